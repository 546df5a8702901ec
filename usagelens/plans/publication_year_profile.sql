SELECT publication_year, count(*) AS n_rows,
       CASE WHEN regexp_full_match(trim(publication_year), '[0-9]{4}') THEN CAST(trim(publication_year) AS INTEGER) END AS year,
       coalesce(trim(publication_year) IN ($publication_years), FALSE) AS kept
FROM item_reports GROUP BY publication_year

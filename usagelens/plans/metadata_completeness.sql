-- with: distinct_lines
SELECT platform, report_year, count(*) AS n_lines,
       avg(CASE WHEN doi IS NOT NULL AND trim(doi) <> '' THEN 1.0 ELSE 0.0 END) AS doi_share,
       avg(CASE WHEN uri IS NOT NULL AND trim(uri) <> '' THEN 1.0 ELSE 0.0 END) AS uri_share,
       avg(CASE WHEN authors IS NOT NULL AND trim(authors) <> '' THEN 1.0 ELSE 0.0 END) AS authors_share,
       avg(CASE WHEN publisher IS NOT NULL AND trim(publisher) <> '' THEN 1.0 ELSE 0.0 END) AS publisher_share,
       avg(CASE WHEN item_id IS NOT NULL AND trim(item_id) <> '' THEN 1.0 ELSE 0.0 END) AS item_id_share,
       avg(CASE WHEN regexp_full_match(trim(publication_year), '[0-9]{4}') THEN 1.0 ELSE 0.0 END) AS pub_year_ok
FROM dlines GROUP BY platform, report_year

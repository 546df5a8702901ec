-- with: distinct_lines
SELECT item_type, CAST(report_year - CAST(trim(publication_year) AS INTEGER) AS INTEGER) AS age,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS downloads,
       count(DISTINCT item_id) AS n_items
FROM dcells
WHERE metric = $metric AND regexp_full_match(trim(publication_year), '[0-9]{4}')
GROUP BY item_type, age

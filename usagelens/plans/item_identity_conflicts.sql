WITH keys AS (
    SELECT DISTINCT platform, item_id, title, authors, doi, publication_year, metric, item_type, publisher
    FROM item_reports WHERE item_id IS NOT NULL
)
SELECT platform, item_id, count(*) AS n_keys,
       count(DISTINCT title) AS n_titles, count(DISTINCT doi) AS n_dois, count(DISTINCT metric) AS n_metrics,
       count(DISTINCT doi) > 1 AND count(DISTINCT lower(doi)) = 1 AS doi_case_only
FROM keys GROUP BY platform, item_id HAVING count(*) > 1

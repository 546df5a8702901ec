-- with: distinct_lines
SELECT item_type, metric, month, CAST(sum(v) AS BIGINT) AS downloads, count(DISTINCT item_id) AS n_items
FROM dcells WHERE v IS NOT NULL
GROUP BY item_type, metric, month

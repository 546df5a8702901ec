WITH counts AS (
    SELECT platform, item_type, count(DISTINCT item_id) AS n_items
    FROM item_reports WHERE item_id IS NOT NULL GROUP BY platform, item_type
)
SELECT platform, item_type, n_items, n_items / sum(n_items) OVER (PARTITION BY platform) AS share FROM counts

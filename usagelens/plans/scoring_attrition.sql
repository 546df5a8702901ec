-- with: peer_scores
, listed AS (SELECT * FROM lines WHERE platform IN (SELECT platform FROM peers)),
items AS (
    SELECT platform, item_type, item_id, coalesce(bool_or(metric = $metric), false) AS has_metric
    FROM listed WHERE item_id IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT i.*, f.first_month, s.score
    FROM items i
    LEFT JOIN first_months f ON f.platform = i.platform AND f.item_id = i.item_id AND f.item_type IS NOT DISTINCT FROM i.item_type
    LEFT JOIN scores s ON s.platform = i.platform AND s.item_id = i.item_id AND s.item_type IS NOT DISTINCT FROM i.item_type
)
SELECT p.platform, count(j.platform) AS n_items,
       count(*) FILTER (WHERE NOT j.has_metric) AS n_other_metric,
       count(*) FILTER (WHERE j.has_metric AND j.first_month IS NULL) AS n_never_downloaded,
       count(*) FILTER (WHERE j.first_month IS NOT NULL AND j.score IS NULL) AS n_too_recent,
       count(j.score) AS n_scored,
       (SELECT count(*) FROM listed l WHERE l.platform = p.platform AND l.item_id IS NULL) AS n_lines_without_id
FROM peers p LEFT JOIN judged j ON j.platform = p.platform
GROUP BY p.platform

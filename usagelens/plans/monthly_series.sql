-- with: peer_scores
, spans AS (
    SELECT platform, item_type, item_id, min(month) AS first_month FROM item_month GROUP BY ALL
),
calendar AS (
    SELECT s.platform, s.item_type, s.item_id, CAST(g.month AS DATE) AS month
    FROM spans s,
         LATERAL (SELECT unnest(generate_series(CAST(s.first_month AS TIMESTAMP), CAST($observed_through AS TIMESTAMP), INTERVAL 1 MONTH)) AS month) g
),
dense AS (
    SELECT c.platform, c.item_type, c.item_id, c.month, CAST(m.downloads AS BIGINT) AS downloads
    FROM calendar c
    LEFT JOIN item_month m
      ON m.platform = c.platform AND m.item_id = c.item_id AND m.month = c.month
     AND m.item_type IS NOT DISTINCT FROM c.item_type
)
SELECT platform, item_type, item_id, month, downloads,
       CAST(sum(coalesce(downloads, 0)) OVER (PARTITION BY platform, item_type, item_id ORDER BY month) AS BIGINT) AS running_total
FROM dense

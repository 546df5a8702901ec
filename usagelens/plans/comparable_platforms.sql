-- with: peer_scores
, common AS (
    SELECT item_type FROM (
        SELECT item_type, rank() OVER (ORDER BY count(*) DESC) AS r FROM scores GROUP BY item_type
    ) WHERE r <= $top_types
),
counted AS (
    SELECT s.platform, s.item_type, count(*) AS n_items
    FROM scores s
    WHERE s.platform IN (SELECT platform FROM scorecard WHERE n_items > $scored_over)
      AND EXISTS (SELECT 1 FROM common c WHERE c.item_type IS NOT DISTINCT FROM s.item_type)
    GROUP BY s.platform, s.item_type
),
totals AS (SELECT platform, CAST(sum(n_items) AS BIGINT) AS n_total FROM counted GROUP BY platform),
dense AS (
    SELECT t.platform, t.n_total, c.item_type, coalesce(n.n_items, 0) / t.n_total AS share
    FROM totals t CROSS JOIN common c
    LEFT JOIN counted n ON n.platform = t.platform AND n.item_type IS NOT DISTINCT FROM c.item_type
)
SELECT a.platform, b.platform AS other, a.n_total, b.n_total AS other_total,
       b.n_total / a.n_total AS size_ratio, sum(abs(a.share - b.share)) / 2 AS mix_distance
FROM dense a JOIN dense b ON a.item_type IS NOT DISTINCT FROM b.item_type AND a.platform <> b.platform
GROUP BY ALL

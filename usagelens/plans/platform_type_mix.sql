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
)
SELECT platform, item_type, n_items,
       CAST(sum(n_items) OVER (PARTITION BY platform) AS BIGINT) AS n_total,
       n_items / sum(n_items) OVER (PARTITION BY platform) AS share
FROM counted

-- with: peer_scores
, common AS (
    SELECT item_type FROM scores GROUP BY item_type
    QUALIFY rank() OVER (ORDER BY count(*) DESC) <= $top_types
),
shares AS (
    SELECT f.platform, c.item_type,
           count(*) FILTER (WHERE g.platform = f.platform) AS focus_items, count(*) AS peer_items,
           avg(top10) FILTER (WHERE g.platform = f.platform) AS focus_top10,
           avg(top25) FILTER (WHERE g.platform = f.platform) AS focus_top25,
           avg(top50) FILTER (WHERE g.platform = f.platform) AS focus_top50,
           avg(top10) AS peer_top10, avg(top25) AS peer_top25, avg(top50) AS peer_top50
    FROM (SELECT DISTINCT unnest([$focus_a, $focus_b]) AS platform) f
    CROSS JOIN common c
    JOIN flags g ON g.item_type IS NOT DISTINCT FROM c.item_type
    GROUP BY f.platform, c.item_type
)
SELECT *, focus_top10 - peer_top10 AS gap_top10, focus_top25 - peer_top25 AS gap_top25,
       focus_top50 - peer_top50 AS gap_top50
FROM shares

-- with: peer_scores
, crows AS (SELECT DISTINCT * FROM country_reports WHERE metric = $metric),
common AS (
    SELECT item_type FROM (
        SELECT item_type, rank() OVER (ORDER BY count(*) DESC) AS r FROM scores GROUP BY item_type
    ) WHERE r <= $top_types
),
mix AS (
    SELECT s.platform, s.item_type, count(*) AS n_items, count(*) / sum(count(*)) OVER (PARTITION BY s.platform) AS share
    FROM scores s
    WHERE s.platform IN (SELECT platform FROM scorecard WHERE n_items > $scored_over)
      AND EXISTS (SELECT 1 FROM common c WHERE c.item_type IS NOT DISTINCT FROM s.item_type)
    GROUP BY s.platform, s.item_type
),
tagged AS (
    SELECT 'A' AS segment, country, period_total FROM crows WHERE platform = $focus_a
    UNION ALL SELECT 'B', country, period_total FROM crows WHERE platform = $focus_b
    UNION ALL SELECT 'peer theses', country, period_total FROM crows WHERE platform IN (SELECT platform FROM peers) AND item_type = $split_type
    UNION ALL SELECT 'peer other', country, period_total FROM crows WHERE platform IN (SELECT platform FROM peers) AND item_type <> $split_type
),
totals AS (
    SELECT segment, country, CASE WHEN count(*) = count(period_total) THEN sum(period_total) END AS downloads FROM tagged GROUP BY segment, country
),
top AS (
    SELECT * FROM (SELECT *, rank() OVER (PARTITION BY segment ORDER BY downloads DESC NULLS LAST) AS r FROM totals) WHERE r <= $top_countries
)
SELECT 'tier bands' AS result, platform AS subject, band AS category, share AS value
FROM (SELECT platform, unnest(['top10', 'top10_25', 'top25_50', 'below_median']) AS band,
             unnest([share_top10, share_top25 - share_top10, share_top50 - share_top25, 1 - share_top50]) AS share
      FROM scorecard WHERE n_items > $scored_over)
UNION ALL SELECT 'type counts', platform, item_type, CAST(n_items AS DOUBLE) FROM mix
UNION ALL SELECT 'type shares', platform, item_type, share FROM mix
UNION ALL SELECT 'origins', segment, country, CAST(downloads / nullif(sum(downloads) OVER (PARTITION BY segment), 0) AS DOUBLE) FROM top

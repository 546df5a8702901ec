-- with: peer_scores
, crows AS (SELECT DISTINCT * FROM country_reports WHERE metric = $metric),
tagged AS (
    SELECT 'A' AS segment, country, period_total FROM crows WHERE platform = $focus_a
    UNION ALL
    SELECT 'B', country, period_total FROM crows WHERE platform = $focus_b
    UNION ALL
    SELECT 'peer theses', country, period_total FROM crows
    WHERE item_type = $split_type AND platform IN (SELECT platform FROM peers)
    UNION ALL
    SELECT 'peer other', country, period_total FROM crows
    WHERE item_type <> $split_type AND platform IN (SELECT platform FROM peers)
),
totals AS (
    SELECT segment, country,
           CASE WHEN count(period_total) = count(*) THEN CAST(sum(period_total) AS BIGINT) END AS downloads
    FROM tagged GROUP BY segment, country
),
kept AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY segment ORDER BY downloads DESC NULLS LAST) AS r FROM totals
    ) WHERE r <= $top_countries
)
SELECT segment, country, downloads,
       downloads / nullif(sum(downloads) OVER (PARTITION BY segment), 0) AS share
FROM kept

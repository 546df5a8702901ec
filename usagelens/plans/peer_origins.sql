-- with: peer_scores
, crows AS (SELECT DISTINCT * FROM country_reports),
tagged AS (
    SELECT CASE WHEN item_type = $split_type THEN 'theses' ELSE 'other' END AS segment, country, period_total
    FROM crows
    WHERE metric = $metric AND item_type IS NOT NULL AND platform IN (SELECT platform FROM peers)
),
totals AS (
    SELECT segment, country,
           CASE WHEN count(period_total) = count(*) THEN CAST(sum(period_total) AS BIGINT) END AS downloads
    FROM tagged GROUP BY segment, country
),
kept AS (
    SELECT * FROM (
        SELECT *, CAST(rank() OVER (PARTITION BY segment ORDER BY downloads DESC NULLS LAST) AS INTEGER) AS country_rank
        FROM totals
    ) WHERE country_rank <= $top_countries
)
SELECT segment, country, downloads, country_rank,
       downloads / nullif(sum(downloads) OVER (PARTITION BY segment), 0) AS share
FROM kept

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
),
shares AS (
    SELECT segment, country, downloads / nullif(sum(downloads) OVER (PARTITION BY segment), 0) AS share FROM kept
),
pairs AS (
    SELECT 'A' AS focus, 'peer other' AS peer UNION ALL SELECT 'B', 'peer theses'
),
f AS (SELECT p.focus AS seg, s.country, s.share FROM shares s JOIN pairs p ON p.focus = s.segment),
q AS (SELECT p.focus AS seg, s.country, s.share FROM shares s JOIN pairs p ON p.peer = s.segment)
SELECT coalesce(f.seg, q.seg) AS segment,
       CASE WHEN f.seg IS NOT NULL THEN f.country ELSE q.country END AS country,
       f.share AS focus_share, q.share AS peer_share, f.share - q.share AS gap
FROM f FULL JOIN q ON f.seg = q.seg AND f.country IS NOT DISTINCT FROM q.country

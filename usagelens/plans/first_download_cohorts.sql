-- with: distinct_lines
, monthly AS (
    SELECT platform, item_id, month, sum(v) AS d FROM dcells
    WHERE metric = $metric AND platform IS NOT NULL AND item_id IS NOT NULL AND month <= $observed_through
    GROUP BY platform, item_id, month
),
cohorts AS (
    SELECT platform, item_id, min(month) FILTER (WHERE d > 0) AS cohort FROM monthly GROUP BY platform, item_id
),
sizes AS (
    SELECT platform, cohort, count(*) AS cohort_size FROM cohorts WHERE cohort IS NOT NULL GROUP BY platform, cohort
),
offsets AS (
    SELECT platform, cohort, cohort_size,
           unnest(generate_series(0, CAST(date_diff('month', cohort, $observed_through) AS BIGINT))) AS months_since
    FROM sizes
),
activity AS (
    SELECT c.platform, c.cohort, date_diff('month', c.cohort, m.month) AS months_since,
           count(*) AS active, sum(m.d) AS downloads
    FROM cohorts c JOIN monthly m ON m.platform = c.platform AND m.item_id = c.item_id
    WHERE m.d > 0 AND m.month >= c.cohort
    GROUP BY ALL
)
SELECT o.platform, o.cohort, CAST(o.months_since AS INTEGER) AS months_since, o.cohort_size,
       CAST(coalesce(a.active, 0) AS BIGINT) AS active, CAST(coalesce(a.downloads, 0) AS BIGINT) AS downloads
FROM offsets o LEFT JOIN activity a
  ON a.platform = o.platform AND a.cohort = o.cohort AND a.months_since = o.months_since

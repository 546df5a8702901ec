-- with: distinct_lines
, platforms AS (
    SELECT DISTINCT platform FROM dlines WHERE metric = $metric AND platform IS NOT NULL
),
months AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2020-01-01', CAST($observed_through AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
),
sums AS (
    SELECT platform, month, sum(v) AS d FROM dcells
    WHERE metric = $metric AND platform IS NOT NULL AND v IS NOT NULL
    GROUP BY platform, month
),
dense AS (
    SELECT p.platform, m.month, CAST(coalesce(s.d, 0) AS BIGINT) AS downloads
    FROM platforms p CROSS JOIN months m
    LEFT JOIN sums s ON s.platform = p.platform AND s.month = m.month
)
SELECT platform, month, downloads,
       CAST(sum(downloads) OVER (PARTITION BY platform ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12,
       month >= DATE '2020-12-01' AS full_window
FROM dense

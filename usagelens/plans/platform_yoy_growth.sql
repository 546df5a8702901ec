-- with: distinct_lines
, yearly AS (
    SELECT platform, report_year, CAST(coalesce(sum(v), 0) AS BIGINT) AS downloads
    FROM dcells WHERE metric = $metric AND platform IS NOT NULL
    GROUP BY platform, report_year
)
SELECT y.platform, y.report_year, y.downloads, p.downloads AS previous,
       (y.downloads - p.downloads) / nullif(CAST(p.downloads AS DOUBLE), 0) AS growth
FROM yearly y LEFT JOIN yearly p ON p.platform = y.platform AND p.report_year = y.report_year - 1

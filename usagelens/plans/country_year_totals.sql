-- with: country_rows
, sums AS (
    SELECT country, report_year, metric, CAST(sum(period_total) AS BIGINT) AS downloads,
           count(*) FILTER (WHERE period_total IS NULL) AS n_null
    FROM crows GROUP BY country, report_year, metric
)
SELECT *, downloads / nullif(CAST(sum(downloads) OVER (PARTITION BY report_year, metric) AS DOUBLE), 0) AS share
FROM sums

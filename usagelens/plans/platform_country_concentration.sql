-- with: country_rows
, per_country AS (
    SELECT platform, report_year, country, sum(period_total) AS d
    FROM crows
    WHERE metric = $metric AND period_total IS NOT NULL AND country IS NOT NULL
    GROUP BY platform, report_year, country
),
ranked AS (
    SELECT *, sum(d) OVER (PARTITION BY platform, report_year) AS total,
           row_number() OVER (PARTITION BY platform, report_year ORDER BY d DESC, country) AS r
    FROM per_country
)
SELECT platform, report_year, CAST(max(total) AS BIGINT) AS total,
       count(*) FILTER (WHERE d > 0) AS n_countries,
       max(country) FILTER (WHERE r = 1) AS top_country,
       max(d) / max(total) AS top_share,
       sum((d / total) * (d / total)) AS hhi
FROM ranked
GROUP BY platform, report_year
HAVING max(total) > 0

-- with: country_rows
, totals AS (
    SELECT country, CASE WHEN count(period_total) = count(*) THEN CAST(sum(period_total) AS BIGINT) END AS downloads
    FROM crows
    WHERE platform = $focus_a AND metric = $metric
    GROUP BY country
),
kept AS (
    SELECT * FROM (
        SELECT *, CAST(rank() OVER (ORDER BY downloads DESC NULLS LAST) AS INTEGER) AS country_rank FROM totals
    ) WHERE country_rank <= $top_countries
)
SELECT country, downloads, country_rank,
       downloads / nullif(sum(downloads) OVER (), 0) AS share
FROM kept

-- with: country_rows
, totals AS (
    SELECT item_type, country,
           CASE WHEN count(period_total) = count(*) THEN CAST(sum(period_total) AS BIGINT) END AS downloads
    FROM crows
    WHERE platform = $focus_a AND metric = $metric
    GROUP BY item_type, country
),
kept AS (
    SELECT * FROM (
        SELECT *, CAST(rank() OVER (PARTITION BY item_type ORDER BY downloads DESC NULLS LAST) AS INTEGER) AS country_rank
        FROM totals
    ) WHERE country_rank <= $top_countries
)
SELECT item_type, country, downloads, country_rank,
       downloads / nullif(sum(downloads) OVER (PARTITION BY item_type), 0) AS share
FROM kept

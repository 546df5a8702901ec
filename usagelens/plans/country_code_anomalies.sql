-- with: country_rows
, odd AS (
    SELECT country, count(*) AS n_rows, CAST(sum(period_total) AS BIGINT) AS downloads
    FROM crows WHERE country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}')
    GROUP BY country
)
SELECT country, n_rows, downloads,
       coalesce(regexp_full_match(upper(trim(country)), '[A-Z]{2}')
                AND upper(trim(country)) IN (SELECT country FROM crows WHERE country IS NOT NULL), FALSE) AS upper_match
FROM odd

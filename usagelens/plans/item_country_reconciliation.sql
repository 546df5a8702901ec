WITH items AS (
    SELECT platform, report_year, item_type, metric,
           CAST(coalesce(sum(list_sum([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12])), 0) AS BIGINT) AS item_downloads
    FROM (SELECT DISTINCT * EXCLUDE (file_id) FROM item_reports) GROUP BY ALL
),
countries AS (
    SELECT platform, report_year, item_type, metric, CAST(coalesce(sum(period_total), 0) AS BIGINT) AS country_downloads
    FROM (SELECT DISTINCT * FROM country_reports) GROUP BY ALL
)
SELECT platform, report_year, item_type, metric, max(item_downloads) AS item_downloads, max(country_downloads) AS country_downloads,
       max(country_downloads) - max(item_downloads) AS difference
FROM (SELECT *, NULL::BIGINT AS country_downloads FROM items
      UNION ALL BY NAME SELECT *, NULL::BIGINT AS item_downloads FROM countries)
GROUP BY platform, report_year, item_type, metric

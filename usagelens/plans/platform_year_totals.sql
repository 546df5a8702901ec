-- with: distinct_lines
SELECT platform, report_year, metric,
       CAST(sum(coalesce(m01,0)+coalesce(m02,0)+coalesce(m03,0)+coalesce(m04,0)+coalesce(m05,0)+coalesce(m06,0)
              +coalesce(m07,0)+coalesce(m08,0)+coalesce(m09,0)+coalesce(m10,0)+coalesce(m11,0)+coalesce(m12,0)) AS BIGINT) AS month_downloads,
       CAST(sum(period_total) AS BIGINT) AS stated_total,
       count(*) AS n_lines,
       count(*) FILTER (WHERE period_total IS NULL) AS n_null_totals,
       count(DISTINCT item_id) AS n_items
FROM dlines
GROUP BY platform, report_year, metric

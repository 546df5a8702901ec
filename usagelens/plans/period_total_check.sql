WITH rows AS (
    SELECT DISTINCT * FROM item_reports
),
sums AS (
    SELECT *, CAST(coalesce(m01,0)+coalesce(m02,0)+coalesce(m03,0)+coalesce(m04,0)+coalesce(m05,0)+coalesce(m06,0)
                 +coalesce(m07,0)+coalesce(m08,0)+coalesce(m09,0)+coalesce(m10,0)+coalesce(m11,0)+coalesce(m12,0) AS BIGINT) AS month_sum
    FROM rows
)
SELECT file_id, platform, item_id, metric, report_year, period_total, month_sum, period_total - month_sum AS difference
FROM sums WHERE period_total IS NULL OR period_total <> month_sum

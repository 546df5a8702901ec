WITH file_platforms AS (
    SELECT DISTINCT file_id, platform FROM item_reports
),
files AS (
    SELECT p.platform, f.report_year, f.file_id, f.file_name,
           CAST(trunc((epoch_us(f.delivered_at) - epoch_us(make_timestamptz(f.report_year + 1, 1, 1, 0, 0, 0, 'UTC'))) / 86400000000.0) AS INTEGER) AS days_late
    FROM report_files f JOIN file_platforms p ON p.file_id = f.file_id
    WHERE f.report_kind = 'items'
)
SELECT platform, report_year, count(DISTINCT file_id) AS n_files, max(days_late) AS max_days_late,
       count(DISTINCT file_id) FILTER (WHERE days_late > $late_after_days) AS n_late,
       count(DISTINCT file_id) FILTER (WHERE starts_with(file_name, 'resent/')) AS n_resent
FROM files GROUP BY platform, report_year

SELECT 'item_reports' AS source, file_id, count(*) AS n_rows, list_sort(list_distinct(list(report_year))) AS report_years
FROM item_reports WHERE file_id NOT IN (SELECT file_id FROM report_files) GROUP BY file_id
UNION ALL
SELECT 'country_reports', file_id, count(*), list_sort(list_distinct(list(report_year)))
FROM country_reports WHERE file_id NOT IN (SELECT file_id FROM report_files) GROUP BY file_id

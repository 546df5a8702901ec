SELECT file_id, report_year, platform, item_id, metric, count(*) AS copies
FROM item_reports
GROUP BY file_id, report_year, title, authors, doi, publication_year, metric, item_type, publisher, item_id, platform,
         uri, period_total, m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12
HAVING count(*) > 1

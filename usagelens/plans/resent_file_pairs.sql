WITH lines AS (
    SELECT DISTINCT file_id,
           (report_year, title, authors, doi, publication_year, metric, item_type, publisher, item_id, platform, uri,
            period_total, m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12) AS line
    FROM item_reports
),
sizes AS (
    SELECT file_id, count(*) AS n FROM lines GROUP BY file_id
),
shared AS (
    SELECT a.file_id AS original_id, b.file_id AS copy_id, count(*) AS n_common
    FROM lines a JOIN lines b
      ON a.file_id < b.file_id
     AND a.line IS NOT DISTINCT FROM b.line
    GROUP BY a.file_id, b.file_id
)
SELECT s.original_id, s.copy_id, s.n_common AS n_lines,
       CAST(fo.delivered_at AS TIMESTAMP) AS original_delivered, CAST(fc.delivered_at AS TIMESTAMP) AS copy_delivered
FROM shared s
JOIN sizes so ON so.file_id = s.original_id
JOIN sizes sc ON sc.file_id = s.copy_id
LEFT JOIN report_files fo ON fo.file_id = s.original_id
LEFT JOIN report_files fc ON fc.file_id = s.copy_id
WHERE s.n_common = so.n AND s.n_common = sc.n

WITH received AS (
    SELECT file_id, 'items' AS kind, count(*) AS n FROM item_reports GROUP BY file_id
    UNION ALL
    SELECT file_id, 'countries', count(*) FROM country_reports GROUP BY file_id
)
SELECT f.file_id, f.report_kind, f.declared_rows AS declared, coalesce(r.n, 0) AS received,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'empty'
            WHEN f.declared_rows IS NULL THEN 'unknown'
            WHEN coalesce(r.n, 0) = f.declared_rows THEN 'match'
            WHEN coalesce(r.n, 0) < f.declared_rows THEN 'short'
            ELSE 'over' END AS status
FROM report_files f LEFT JOIN received r ON r.file_id = f.file_id AND r.kind = f.report_kind

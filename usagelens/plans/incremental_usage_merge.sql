WITH files AS (
    SELECT file_id, delivered_at FROM report_files WHERE report_kind = 'items'
),
lines AS (
    SELECT DISTINCT i.*, f.delivered_at
    FROM item_reports i JOIN files f ON f.file_id = i.file_id
    WHERE i.item_id IS NOT NULL
),
cells AS (
    SELECT l.platform, l.item_id, l.metric, make_date(l.report_year, r.j, 1) AS month, l.file_id, l.delivered_at,
           [l.m01, l.m02, l.m03, l.m04, l.m05, l.m06, l.m07, l.m08, l.m09, l.m10, l.m11, l.m12][r.j] AS v
    FROM lines l CROSS JOIN (SELECT range AS j FROM range(1, 13)) r
),
per_file AS (
    SELECT platform, item_id, metric, month, file_id, delivered_at, CAST(sum(v) AS BIGINT) AS downloads
    FROM cells WHERE v IS NOT NULL
    GROUP BY ALL
)
SELECT platform, item_id, metric, month, downloads, file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY platform, item_id, metric, month ORDER BY delivered_at DESC, file_id DESC) AS r
    FROM per_file
) WHERE r = 1

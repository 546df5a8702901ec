WITH good AS (
    SELECT i.*
    FROM item_reports i JOIN report_files f ON f.file_id = i.file_id
    WHERE f.report_kind = 'items' AND f.report_year = i.report_year
      AND i.report_year BETWEEN 2020 AND 2023
),
lines AS (
    SELECT * EXCLUDE (file_id), min(file_id) AS file_id FROM good GROUP BY ALL
)
SELECT l.file_id, l.report_year, l.title, l.authors, l.doi, l.publication_year, l.metric, l.item_type, l.publisher,
       l.item_id, l.platform, make_date(l.report_year, r.j, 1) AS month,
       [l.m01, l.m02, l.m03, l.m04, l.m05, l.m06, l.m07, l.m08, l.m09, l.m10, l.m11, l.m12][r.j] AS downloads
FROM lines l CROSS JOIN (SELECT range AS j FROM range(1, 13)) r

-- Shared steps: item report lines equal in all columns but file_id counted
-- once, and their month cells one row per line and month.
WITH dlines AS (
    SELECT DISTINCT * EXCLUDE (file_id) FROM item_reports
),
dcells AS (
    SELECT l.*, make_date(l.report_year, r.j, 1) AS month,
           [l.m01, l.m02, l.m03, l.m04, l.m05, l.m06, l.m07, l.m08, l.m09, l.m10, l.m11, l.m12][r.j] AS v
    FROM dlines l CROSS JOIN (SELECT range AS j FROM range(1, 13)) r
)

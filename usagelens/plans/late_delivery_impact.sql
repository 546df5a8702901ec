WITH rows AS (
    SELECT i.* EXCLUDE (file_id), f.delivered_at
    FROM item_reports i JOIN report_files f ON f.file_id = i.file_id
    WHERE i.metric = $metric
),
lines AS (
    SELECT * EXCLUDE (delivered_at), min(delivered_at) AS first_delivered FROM rows GROUP BY ALL
),
cells AS (
    SELECT l.platform, make_date(l.report_year, r.j, 1) AS month, l.first_delivered <= $late_cutoff AS on_time,
           [l.m01, l.m02, l.m03, l.m04, l.m05, l.m06, l.m07, l.m08, l.m09, l.m10, l.m11, l.m12][r.j] AS v
    FROM lines l CROSS JOIN (SELECT range AS j FROM range(1, 13)) r
)
SELECT platform, month,
       CAST(coalesce(sum(v) FILTER (WHERE on_time), 0) AS BIGINT) AS on_time,
       CAST(sum(v) AS BIGINT) AS final,
       CAST(sum(v) - coalesce(sum(v) FILTER (WHERE on_time), 0) AS BIGINT) AS added
FROM cells WHERE v IS NOT NULL
GROUP BY platform, month

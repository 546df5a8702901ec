WITH cells AS (
    SELECT l.platform, l.item_id, l.metric, make_date(l.report_year, r.j, 1) AS month,
           [l.m01, l.m02, l.m03, l.m04, l.m05, l.m06, l.m07, l.m08, l.m09, l.m10, l.m11, l.m12][r.j] AS v
    FROM item_reports l CROSS JOIN (SELECT range AS j FROM range(1, 13)) r
    WHERE l.item_id IS NOT NULL
),
covered AS (
    SELECT platform, item_id, metric, month, count(v) AS n_filled FROM cells GROUP BY ALL
),
firsts AS (
    SELECT *, min(month) FILTER (WHERE n_filled > 0) OVER (PARTITION BY platform, item_id, metric) AS first_month FROM covered
)
SELECT platform, item_id, metric, month FROM firsts WHERE n_filled = 0 AND month > first_month

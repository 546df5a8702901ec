-- with: distinct_lines
, monthly AS (
    SELECT platform, item_id, month, sum(v) AS d, max(v) AS top_cell
    FROM dcells WHERE metric = $metric AND item_id IS NOT NULL
    GROUP BY platform, item_id, month
)
SELECT platform, item_id, CAST(coalesce(sum(d), 0) AS BIGINT) AS downloads,
       min(month) FILTER (WHERE top_cell > 0) AS first_month,
       max(month) FILTER (WHERE top_cell > 0) AS last_month,
       CAST(count(*) FILTER (WHERE d > 0) AS INTEGER) AS active_months
FROM monthly GROUP BY platform, item_id

-- with: distinct_lines
, sums AS (
    SELECT platform, report_year,
           CAST(coalesce(sum(v) FILTER (WHERE metric = 'Unique_Item_Requests'), 0) AS BIGINT) AS unique_requests,
           CAST(coalesce(sum(v) FILTER (WHERE metric = 'Total_Item_Requests'), 0) AS BIGINT) AS total_requests
    FROM dcells
    WHERE metric IN ('Unique_Item_Requests', 'Total_Item_Requests')
    GROUP BY platform, report_year
)
SELECT platform, report_year, unique_requests, total_requests,
       total_requests / nullif(CAST(unique_requests AS DOUBLE), 0) AS ratio
FROM sums

SELECT platform, item_id, min(report_year) AS first_year, max(report_year) AS last_year, count(*) AS n_rows
FROM item_reports
WHERE item_id IS NOT NULL
GROUP BY platform, item_id
HAVING count(*) FILTER (WHERE coalesce(m01,0) <> 0 OR coalesce(m02,0) <> 0 OR coalesce(m03,0) <> 0 OR coalesce(m04,0) <> 0
                           OR coalesce(m05,0) <> 0 OR coalesce(m06,0) <> 0 OR coalesce(m07,0) <> 0 OR coalesce(m08,0) <> 0
                           OR coalesce(m09,0) <> 0 OR coalesce(m10,0) <> 0 OR coalesce(m11,0) <> 0 OR coalesce(m12,0) <> 0) = 0

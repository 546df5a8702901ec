-- with: distinct_lines
SELECT platform, metric, month, CAST(sum(v) AS BIGINT) AS downloads, count(*) AS n_lines
FROM dcells WHERE v IS NOT NULL
GROUP BY platform, metric, month

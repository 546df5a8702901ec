WITH seen AS (
    SELECT platform, sum(ni) AS n_item_rows, sum(nc) AS n_country_rows FROM (
        SELECT platform, 1 AS ni, 0 AS nc FROM item_reports WHERE platform IS NOT NULL
        UNION ALL
        SELECT platform, 0, 1 FROM country_reports WHERE platform IS NOT NULL
    ) GROUP BY platform
),
near AS (
    SELECT lower(trim(platform)) AS norm, min(platform) AS near_match FROM platform_registry GROUP BY 1
)
SELECT s.platform, CAST(s.n_item_rows AS BIGINT) AS n_item_rows, CAST(s.n_country_rows AS BIGINT) AS n_country_rows, n.near_match
FROM seen s LEFT JOIN near n ON n.norm = lower(trim(s.platform))
WHERE s.platform NOT IN (SELECT platform FROM platform_registry)

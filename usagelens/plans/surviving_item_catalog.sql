WITH RECURSIVE counting AS (
    SELECT platform, item_id, CASE WHEN change = 'merged' THEN into_id END AS into_id
    FROM item_id_changes
    WHERE change = 'withdrawn' OR (change = 'merged' AND into_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY platform, item_id ORDER BY changed_at DESC, change_id DESC) = 1
),
walk AS (
    SELECT platform, item_id, into_id AS at, [item_id] AS path FROM counting WHERE into_id IS NOT NULL
    UNION ALL
    SELECT w.platform, w.item_id, c.into_id, list_append(w.path, w.at)
    FROM walk w JOIN counting c ON c.platform = w.platform AND c.item_id = w.at
    WHERE c.into_id IS NOT NULL AND NOT list_contains(w.path, w.at)
),
ends AS (
    SELECT w.platform, w.item_id, w.at
    FROM walk w LEFT JOIN counting c ON c.platform = w.platform AND c.item_id = w.at AND c.into_id IS NOT NULL
    WHERE c.item_id IS NULL
),
lines AS (
    SELECT DISTINCT * EXCLUDE (file_id) FROM item_reports WHERE platform IS NOT NULL AND item_id IS NOT NULL
),
reported AS (
    SELECT platform, item_id, min(report_year) AS first_year, max(report_year) AS last_year,
           coalesce(sum(list_sum([m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12])) FILTER (WHERE metric = $metric), 0) AS downloads
    FROM lines GROUP BY platform, item_id
),
led AS (
    SELECT r.*, coalesce(e.at, r.item_id) AS survivor, c.into_id IS NOT NULL AND e.at IS NULL AS in_circle
    FROM reported r
    LEFT JOIN ends e ON e.platform = r.platform AND e.item_id = r.item_id
    LEFT JOIN counting c ON c.platform = r.platform AND c.item_id = r.item_id
)
SELECT l.platform, l.survivor AS item_id,
       CASE WHEN bool_or(in_circle) THEN 'circle' WHEN bool_or(c.item_id IS NOT NULL AND c.into_id IS NULL) THEN 'withdrawn' ELSE 'current' END AS status,
       list_sort(list(DISTINCT l.item_id)) AS reported_ids, min(first_year) AS first_year, max(last_year) AS last_year,
       CAST(sum(downloads) AS BIGINT) AS downloads
FROM led l LEFT JOIN counting c ON c.platform = l.platform AND c.item_id = l.survivor
GROUP BY l.platform, l.survivor

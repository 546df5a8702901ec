-- with: peer_scores
, run AS (
    SELECT f.platform, f.item_type, f.item_id, f.first_month, s.score,
           date_diff('month', f.first_month, m.month) AS k, coalesce(m.downloads, 0) AS downloads
    FROM first_months f
    JOIN item_month m ON m.platform = f.platform AND m.item_id = f.item_id AND m.item_type IS NOT DISTINCT FROM f.item_type
     AND m.month BETWEEN f.first_month AND f.first_month + INTERVAL ($horizon - 1) MONTH AND m.month <= $observed_through
    LEFT JOIN scores s ON s.platform = f.platform AND s.item_id = f.item_id AND s.item_type IS NOT DISTINCT FROM f.item_type
),
recent AS (
    SELECT platform, item_type, item_id, first_month, date_diff('month', first_month, $observed_through) + 1 AS months_seen, sum(downloads) AS so_far
    FROM run WHERE score IS NULL GROUP BY ALL
)
SELECT r.platform, r.item_type, r.item_id, r.first_month, CAST(r.months_seen AS INTEGER) AS months_seen, CAST(r.so_far AS BIGINT) AS downloads_so_far,
       b.basis_items, b.whole / nullif(b.part, 0) AS factor, r.so_far * b.whole / nullif(b.part, 0) AS projected
FROM recent r, LATERAL (
    SELECT count(DISTINCT (u.platform, u.item_type, u.item_id)) AS basis_items, sum(u.downloads) AS whole,
           sum(u.downloads) FILTER (WHERE u.k < r.months_seen) AS part
    FROM run u
    WHERE u.score IS NOT NULL
      AND (u.item_type IS NOT DISTINCT FROM r.item_type OR NOT EXISTS (SELECT 1 FROM scores s WHERE s.item_type IS NOT DISTINCT FROM r.item_type))
) b

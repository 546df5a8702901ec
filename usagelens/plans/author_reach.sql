-- with: peer_scores
, names AS (
    SELECT DISTINCT platform, item_type, item_id,
           trim(unnest(string_split(authors, ';')), chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS author
    FROM lines WHERE metric = $metric AND item_id IS NOT NULL
)
SELECT f.platform, n.author, count(*) AS n_items, CAST(sum(f.score) AS BIGINT) AS downloads, CAST(sum(f.top10) AS BIGINT) AS n_top10
FROM flags f JOIN names n ON n.platform = f.platform AND n.item_id = f.item_id AND n.item_type IS NOT DISTINCT FROM f.item_type
WHERE n.author <> ''
GROUP BY f.platform, n.author

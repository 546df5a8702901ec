-- with: peer_scores
SELECT t.item_type, t.publication_year, t.n_items, t.p50, t.p90,
       t.p50 / nullif(b.p50, 0) AS p50_ratio, t.p90 / nullif(b.p90, 0) AS p90_ratio
FROM year_thresholds t
LEFT JOIN year_thresholds b
  ON b.item_type IS NOT DISTINCT FROM t.item_type
 AND CAST(b.publication_year AS INTEGER) = CAST(t.publication_year AS INTEGER) - 1

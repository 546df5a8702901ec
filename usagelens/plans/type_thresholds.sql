-- with: peer_scores
SELECT item_type, p50, p75, p90, n_items FROM thresholds

-- with: peer_scores
SELECT platform, n_items, CAST(rank() OVER (ORDER BY n_items DESC) AS INTEGER) AS size_rank
FROM peers

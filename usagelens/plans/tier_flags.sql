-- with: peer_scores
SELECT * FROM flags

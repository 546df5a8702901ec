-- with: peer_scores
SELECT * FROM scorecard

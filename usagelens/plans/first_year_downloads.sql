-- with: peer_scores
SELECT platform, item_type, item_id, first_month, end_month, score FROM scores

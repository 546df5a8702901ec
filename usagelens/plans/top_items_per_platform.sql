-- with: peer_scores
SELECT platform, item_type, item_id, score, item_rank FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY platform ORDER BY score DESC) AS INTEGER) AS item_rank FROM scores
) WHERE item_rank <= $top_items

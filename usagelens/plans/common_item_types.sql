-- with: peer_scores
SELECT item_type, n_items, type_rank FROM (
    SELECT item_type, count(*) AS n_items,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS type_rank
    FROM scores
    GROUP BY item_type
)
WHERE type_rank <= $top_types

-- with: peer_scores
SELECT platform, item_type, item_id, score,
       CASE WHEN count(*) OVER (PARTITION BY item_type) = 1 THEN 0.0
            ELSE CAST(rank() OVER (PARTITION BY item_type ORDER BY score) - 1 AS DOUBLE)
                 / (count(*) OVER (PARTITION BY item_type) - 1) END AS pct_rank
FROM scores

-- with: peer_scores
SELECT platform, n_items, share_top10,
       CAST(row_number() OVER (ORDER BY share_top10, platform) AS INTEGER) AS display_order
FROM scorecard
WHERE n_items > $scored_over

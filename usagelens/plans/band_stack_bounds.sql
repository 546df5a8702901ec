-- with: peer_scores
, wide AS (
    SELECT platform,
           share_top10 AS b1,
           share_top25 - share_top10 AS b2,
           share_top50 - share_top25 AS b3,
           1 - share_top50 AS b4
    FROM scorecard
    WHERE n_items > $scored_over
)
SELECT platform, 'top10' AS band, b1 AS share, 0.0 AS lower, b1 AS upper FROM wide
UNION ALL SELECT platform, 'top10_25', b2, b1, b1 + b2 FROM wide
UNION ALL SELECT platform, 'top25_50', b3, b1 + b2, b1 + b2 + b3 FROM wide
UNION ALL SELECT platform, 'below_median', b4, b1 + b2 + b3, b1 + b2 + b3 + b4 FROM wide

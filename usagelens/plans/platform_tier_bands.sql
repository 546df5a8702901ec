-- with: peer_scores
, wide AS (
    SELECT platform, share_top10,
           share_top10 AS b1,
           share_top25 - share_top10 AS b2,
           share_top50 - share_top25 AS b3,
           1 - share_top50 AS b4
    FROM scorecard
    WHERE n_items > $scored_over
)
SELECT platform, band, band_order, share, share_top10,
       abs(b1 + b2 + b3 + b4 - 1) <= 1e-9 AS totals_one
FROM (
    SELECT *, 'top10' AS band, 1 AS band_order, b1 AS share FROM wide
    UNION ALL SELECT *, 'top10_25', 2, b2 FROM wide
    UNION ALL SELECT *, 'top25_50', 3, b3 FROM wide
    UNION ALL SELECT *, 'below_median', 4, b4 FROM wide
)

-- with: peer_scores
SELECT *, n_top10 / n_items AS share_top10, n_top25 / n_items AS share_top25, n_top50 / n_items AS share_top50,
       CAST(rank() OVER (PARTITION BY publication_year ORDER BY n_top10 / n_items DESC) AS INTEGER) AS top10_rank
FROM (
    SELECT s.publication_year, s.platform, count(*) AS n_items,
           count(*) FILTER (WHERE s.score >= t.p90) AS n_top10,
           count(*) FILTER (WHERE s.score >= t.p75) AS n_top25,
           count(*) FILTER (WHERE s.score >= t.p50) AS n_top50
    FROM year_scores s
    JOIN year_thresholds t ON t.publication_year = s.publication_year AND t.item_type IS NOT DISTINCT FROM s.item_type
    GROUP BY s.publication_year, s.platform
)

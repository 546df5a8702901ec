-- with: peer_scores
SELECT platform, item_type, count(*) AS n_items,
       CAST(sum(top10) AS BIGINT) AS n_top10,
       CAST(sum(top25) AS BIGINT) AS n_top25,
       CAST(sum(top50) AS BIGINT) AS n_top50,
       sum(top10) / count(*) AS share_top10,
       sum(top25) / count(*) AS share_top25,
       sum(top50) / count(*) AS share_top50
FROM flags
GROUP BY platform, item_type

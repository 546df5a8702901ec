-- Shared steps: distinct lines of the chosen publication years, the peer
-- cohort, item-month sums of the scoring metric, and first-year scores.
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (file_id)
    FROM item_reports
    WHERE trim(publication_year) IN ($publication_years)
),
eligible AS (
    SELECT DISTINCT platform
    FROM platform_registry
    WHERE org_country = $org_country AND org_type IN ($org_types)
),
peers AS (
    SELECT platform, count(*) AS n_items
    FROM (
        SELECT DISTINCT platform, title, authors, doi, publication_year, metric, item_type, publisher, item_id
        FROM lines
        WHERE platform IN (SELECT platform FROM eligible)
    )
    GROUP BY platform
    HAVING count(*) > $listed_over
),
peer_cells AS (
    SELECT trim(l.publication_year) AS publication_year, l.platform, l.item_type, l.item_id, make_date(l.report_year, r.j, 1) AS month,
           [l.m01, l.m02, l.m03, l.m04, l.m05, l.m06, l.m07, l.m08, l.m09, l.m10, l.m11, l.m12][r.j] AS v
    FROM lines l CROSS JOIN (SELECT range AS j FROM range(1, 13)) r
    WHERE l.metric = $metric AND l.item_id IS NOT NULL
      AND l.platform IN (SELECT platform FROM peers)
),
item_month AS (
    SELECT platform, item_type, item_id, month, sum(v) AS downloads
    FROM peer_cells
    GROUP BY platform, item_type, item_id, month
),
first_months AS (
    SELECT platform, item_type, item_id, min(month) FILTER (WHERE downloads > 0) AS first_month
    FROM item_month
    GROUP BY platform, item_type, item_id
),
scores AS (
    SELECT f.platform, f.item_type, f.item_id, f.first_month,
           CAST(f.first_month + INTERVAL ($horizon - 1) MONTH AS DATE) AS end_month,
           CAST(sum(coalesce(m.downloads, 0)) AS BIGINT) AS score
    FROM first_months f
    JOIN item_month m
      ON m.platform = f.platform AND m.item_id = f.item_id
     AND m.item_type IS NOT DISTINCT FROM f.item_type
     AND m.month BETWEEN f.first_month AND CAST(f.first_month + INTERVAL ($horizon - 1) MONTH AS DATE)
    WHERE f.first_month IS NOT NULL
      AND CAST(f.first_month + INTERVAL ($horizon - 1) MONTH AS DATE) <= $observed_through
    GROUP BY f.platform, f.item_type, f.item_id, f.first_month
),
thresholds AS (
    SELECT item_type,
           quantile_cont(score, 0.5) AS p50,
           quantile_cont(score, 0.75) AS p75,
           quantile_cont(score, 0.9) AS p90,
           count(*) AS n_items
    FROM scores
    GROUP BY item_type
),
flags AS (
    SELECT s.platform, s.item_type, s.item_id, s.score, t.p50, t.p75, t.p90,
           CAST(s.score >= t.p90 AS INTEGER) AS top10,
           CAST(s.score >= t.p75 AS INTEGER) AS top25,
           CAST(s.score >= t.p50 AS INTEGER) AS top50
    FROM scores s JOIN thresholds t ON s.item_type IS NOT DISTINCT FROM t.item_type
),
scorecard AS (
    SELECT platform, count(*) AS n_items,
           CAST(sum(top10) AS BIGINT) AS n_top10,
           CAST(sum(top25) AS BIGINT) AS n_top25,
           CAST(sum(top50) AS BIGINT) AS n_top50,
           sum(top10) / count(*) AS share_top10,
           sum(top25) / count(*) AS share_top25,
           sum(top50) / count(*) AS share_top50
    FROM flags
    GROUP BY platform
),
year_months AS (
    SELECT publication_year, platform, item_type, item_id, month, sum(v) AS downloads,
           min(month) FILTER (WHERE sum(v) > 0)
               OVER (PARTITION BY publication_year, platform, item_type, item_id) AS first_month
    FROM peer_cells
    GROUP BY publication_year, platform, item_type, item_id, month
),
year_scores AS (
    SELECT publication_year, platform, item_type, item_id, CAST(sum(coalesce(downloads, 0)) AS BIGINT) AS score
    FROM year_months
    WHERE month >= first_month AND month < first_month + INTERVAL ($horizon) MONTH
      AND first_month + INTERVAL ($horizon - 1) MONTH <= $observed_through
    GROUP BY publication_year, platform, item_type, item_id
),
year_thresholds AS (
    SELECT publication_year, item_type, count(*) AS n_items, quantile_cont(score, 0.5) AS p50,
           quantile_cont(score, 0.75) AS p75, quantile_cont(score, 0.9) AS p90
    FROM year_scores
    GROUP BY publication_year, item_type
)

WITH lines AS (
    SELECT DISTINCT * EXCLUDE (file_id) FROM item_reports WHERE trim(publication_year) IN ($publication_years)
),
cells AS (
    SELECT *, strftime(make_date(report_year, r.j, 1), '%b-%Y') AS label,
           [m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12][r.j] AS v
    FROM lines CROSS JOIN (SELECT range AS j FROM range(1, 13)) r
),
months AS (
    PIVOT (SELECT title, authors, doi, publication_year, metric, item_type, publisher, item_id, platform, label, v FROM cells)
    ON label IN ('Jan-2020', 'Feb-2020', 'Mar-2020', 'Apr-2020', 'May-2020', 'Jun-2020', 'Jul-2020', 'Aug-2020', 'Sep-2020', 'Oct-2020', 'Nov-2020', 'Dec-2020',
                 'Jan-2021', 'Feb-2021', 'Mar-2021', 'Apr-2021', 'May-2021', 'Jun-2021', 'Jul-2021', 'Aug-2021', 'Sep-2021', 'Oct-2021', 'Nov-2021', 'Dec-2021',
                 'Jan-2022', 'Feb-2022', 'Mar-2022', 'Apr-2022', 'May-2022', 'Jun-2022', 'Jul-2022', 'Aug-2022', 'Sep-2022', 'Oct-2022', 'Nov-2022', 'Dec-2022',
                 'Jan-2023', 'Feb-2023', 'Mar-2023', 'Apr-2023', 'May-2023', 'Jun-2023', 'Jul-2023', 'Aug-2023', 'Sep-2023', 'Oct-2023', 'Nov-2023', 'Dec-2023')
    USING CAST(sum(v) AS BIGINT)
),
totals AS (
    SELECT title, authors, doi, publication_year, metric, item_type, publisher, item_id, platform,
           count(*) AS n_lines, min(report_year) AS first_report_year,
           CAST(sum(period_total) FILTER (WHERE report_year = 2020) AS BIGINT) AS period_total_2020,
           CAST(sum(period_total) FILTER (WHERE report_year = 2021) AS BIGINT) AS period_total_2021,
           CAST(sum(period_total) FILTER (WHERE report_year = 2022) AS BIGINT) AS period_total_2022,
           CAST(sum(period_total) FILTER (WHERE report_year = 2023) AS BIGINT) AS period_total_2023
    FROM lines GROUP BY ALL
)
SELECT t.title, t.authors, t.doi, t.publication_year, t.metric, t.item_type, t.publisher, t.item_id, t.platform, n_lines, first_report_year,
       COLUMNS('^...-2020$$'), period_total_2020, COLUMNS('^...-2021$$'), period_total_2021,
       COLUMNS('^...-2022$$'), period_total_2022, COLUMNS('^...-2023$$'), period_total_2023
FROM totals t JOIN months m
  ON t.title IS NOT DISTINCT FROM m.title AND t.authors IS NOT DISTINCT FROM m.authors AND t.doi IS NOT DISTINCT FROM m.doi
 AND t.publication_year IS NOT DISTINCT FROM m.publication_year AND t.metric IS NOT DISTINCT FROM m.metric
 AND t.item_type IS NOT DISTINCT FROM m.item_type AND t.publisher IS NOT DISTINCT FROM m.publisher
 AND t.item_id IS NOT DISTINCT FROM m.item_id AND t.platform IS NOT DISTINCT FROM m.platform

WITH combos AS (
    SELECT platform, item_id, title, authors, doi, publication_year, item_type, publisher,
           min(report_year) AS valid_from, max(report_year) AS valid_to,
           coalesce(list_sort(list_distinct(list(metric) FILTER (WHERE metric IS NOT NULL))), []::VARCHAR[]) AS metrics
    FROM item_reports WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, valid_to = max(valid_to) OVER (PARTITION BY platform, item_id) AS is_current FROM combos

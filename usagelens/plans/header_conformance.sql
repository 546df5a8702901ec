WITH files AS (
    SELECT file_id, report_kind, list_transform(header, lambda x: trim(x)) AS h,
           CASE report_kind
             WHEN 'items' THEN ['Item', 'Authors', 'DOI', 'Year_Of_Publication', 'Metric_Type', 'Item_Type', 'Publisher',
                                'Proprietary_ID', 'Platform', 'URI', 'Reporting_Period_Total']
                               || list_transform(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                                 lambda m: m || '-' || CAST(report_year AS VARCHAR))
             WHEN 'countries' THEN ['Platform', 'Item_Type', 'Country', 'Metric_Type', 'Reporting_Period_Total']
             ELSE CAST([] AS VARCHAR[]) END AS e
    FROM report_files
),
lists AS (
    SELECT file_id, report_kind,
           list_filter(e, lambda x: NOT list_contains(h, x)) AS missing,
           list_filter(h, lambda x: NOT list_contains(e, x)) AS extra,
           list_filter(h, lambda x: list_contains(e, x)) <> list_filter(e, lambda x: list_contains(h, x)) AS reordered
    FROM files
)
SELECT *, len(missing) = 0 AND len(extra) = 0 AND NOT reordered AS conforms FROM lists

WITH labels AS (
    SELECT file_id, report_year, unnest(header) AS label, unnest(generate_series(1, len(header))) AS position
    FROM report_files WHERE report_kind = 'items'
),
parsed AS (
    SELECT *, lower(regexp_extract(trim(label), '^([A-Za-z]+)-([0-9]{4})$$', 1)) AS name,
           regexp_extract(trim(label), '^([A-Za-z]+)-([0-9]{4})$$', 2) AS yr
    FROM labels
),
numbered AS (
    SELECT *, CASE name
        WHEN 'jan' THEN 1 WHEN 'january' THEN 1 WHEN 'feb' THEN 2 WHEN 'february' THEN 2
        WHEN 'mar' THEN 3 WHEN 'march' THEN 3 WHEN 'apr' THEN 4 WHEN 'april' THEN 4
        WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'june' THEN 6 WHEN 'jul' THEN 7 WHEN 'july' THEN 7
        WHEN 'aug' THEN 8 WHEN 'august' THEN 8 WHEN 'sep' THEN 9 WHEN 'september' THEN 9
        WHEN 'oct' THEN 10 WHEN 'october' THEN 10 WHEN 'nov' THEN 11 WHEN 'november' THEN 11
        WHEN 'dec' THEN 12 WHEN 'december' THEN 12 END AS m
    FROM parsed
)
SELECT file_id, CAST(position AS INTEGER) AS position, label, make_date(CAST(yr AS INTEGER), m, 1) AS month,
       CAST(yr AS INTEGER) = report_year AS in_report_year
FROM numbered WHERE m IS NOT NULL AND yr <> ''

WITH keyed AS (
    SELECT DISTINCT lower(regexp_replace(doi, '^\s+|\s+$$', '', 'g')) AS doi_key, doi, platform, item_id
    FROM item_reports WHERE doi IS NOT NULL AND item_id IS NOT NULL
)
SELECT doi_key,
       count(DISTINCT (platform, item_id)) AS n_items,
       count(DISTINCT doi) AS n_spellings,
       coalesce(list_sort(list_distinct(list(platform) FILTER (WHERE platform IS NOT NULL))), []::VARCHAR[]) AS platforms
FROM keyed GROUP BY doi_key HAVING count(DISTINCT (platform, item_id)) > 1

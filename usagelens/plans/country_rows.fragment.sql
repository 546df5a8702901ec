-- Shared step: country report rows with exact repeats removed.
WITH crows AS (
    SELECT DISTINCT * FROM country_reports
)

-- Rows per feed and days between a row's day and its snapshot.
SELECT 'cases_deaths' AS feed, CAST(snapshot_date - date AS INTEGER) AS lateness_days, count(*) AS rows
FROM cases_deaths WHERE date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hospital_admissions', CAST(snapshot_date - date AS INTEGER), count(*)
FROM hospital_admissions WHERE date IS NOT NULL GROUP BY 2

-- Hospital week labels differing from the ISO week of the date.
SELECT year_week, strftime(date, '%G-W%V') AS iso_week, count(*) AS rows
FROM hospital_admissions
WHERE date IS NOT NULL AND (year_week IS NULL OR year_week <> strftime(date, '%G-W%V'))
GROUP BY 1, 2

-- The hospital feed with the day and label columns renamed.
SELECT country, indicator, date AS reported_date, year_week AS reported_year_week, value,
       source, url, snapshot_date
FROM hospital_admissions

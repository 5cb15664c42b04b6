-- Weekly feed rows whose week label is NULL or not a calendar label.
WITH weeks AS (
    SELECT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
           min(date) AS week_start_date,
           max(date) AS week_end_date
    FROM dim_date
    GROUP BY 1
)
SELECT 'hospital_admissions' AS feed, country, year_week, source, snapshot_date
FROM hospital_admissions WHERE year_week IS NULL OR year_week NOT IN (SELECT year_week FROM weeks)
UNION ALL
SELECT 'testing', country, year_week, testing_data_source, snapshot_date
FROM testing WHERE year_week IS NULL OR year_week NOT IN (SELECT year_week FROM weeks)

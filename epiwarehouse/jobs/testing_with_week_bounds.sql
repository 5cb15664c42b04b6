-- Testing rows with the bounds of their calendar week.
WITH weeks AS (
    SELECT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
           min(date) AS week_start_date,
           max(date) AS week_end_date
    FROM dim_date
    GROUP BY 1
)
SELECT t.*, w.week_start_date, w.week_end_date
FROM testing t
JOIN weeks w ON t.year_week = w.year_week

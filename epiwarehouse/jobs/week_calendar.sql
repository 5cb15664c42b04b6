-- One row per ISO week label with its first and last day.
WITH weeks AS (
    SELECT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
           min(date) AS week_start_date,
           max(date) AS week_end_date
    FROM dim_date
    GROUP BY 1
)
SELECT * FROM weeks

-- Every calendar day with its week label and bounds.
WITH weeks AS (
    SELECT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
           min(date) AS week_start_date,
           max(date) AS week_end_date
    FROM dim_date
    GROUP BY 1
)
SELECT d.date, d.year, d.week_of_year, w.year_week, w.week_start_date, w.week_end_date
FROM dim_date d
JOIN weeks w
  ON CAST(d.year AS VARCHAR) || '-W' || lpad(CAST(d.week_of_year AS VARCHAR), 2, '0') = w.year_week

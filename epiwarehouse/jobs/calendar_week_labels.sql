-- Each calendar day's week label.
SELECT date, CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week
FROM dim_date

-- Calendar days with their week label and whether they open their ISO week.
SELECT *,
       CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
       isodow(date) = 1 AS is_week_start
FROM dim_date

-- Calendar weeks as two zero-padded characters.
SELECT date, lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS week FROM dim_date

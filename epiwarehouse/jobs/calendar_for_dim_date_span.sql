-- An ISO calendar generated over the span of the stored date dimension.
SELECT CAST(d AS DATE) AS date,
       CAST(isoyear(d) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM dim_date)

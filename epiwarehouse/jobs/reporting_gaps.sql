WITH reports AS (
  SELECT country, indicator, source, date FROM cases_deaths
  WHERE indicator IN ('confirmed cases', 'deaths') AND daily_count IS NOT NULL
  UNION
  SELECT country, indicator, source, date FROM hospital_admissions
  WHERE indicator IN ('Daily hospital occupancy', 'Daily ICU occupancy') AND value IS NOT NULL
), placed AS (
  SELECT *, lag(date) OVER (PARTITION BY country, indicator, source ORDER BY date) AS last
  FROM reports WHERE country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
)
SELECT country, indicator, source, last + 1 AS gap_start, date - 1 AS gap_end,
       CAST(date - last - 1 AS INTEGER) AS missing_days
FROM placed WHERE date - last > 1

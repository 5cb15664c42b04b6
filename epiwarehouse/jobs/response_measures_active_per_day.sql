WITH m AS (
  SELECT DISTINCT country, lower(trim(response_measure, ' ')) AS code, date_start,
         coalesce(date_end, (SELECT max(date) FROM dim_date)) AS date_end
  FROM response_measures
  WHERE country IS NOT NULL AND date_start IS NOT NULL AND trim(response_measure, ' ') <> ''
), active AS (
  SELECT DISTINCT m.country, d.date, m.code
  FROM m JOIN dim_date d ON d.date BETWEEN m.date_start AND m.date_end
)
SELECT a.country, l.country_code_2_digit, a.date, CAST(count(*) AS INTEGER) AS active_measures,
       list(a.code ORDER BY a.code) AS measures
FROM active a LEFT JOIN country_lookup l ON l.country = a.country
GROUP BY a.country, l.country_code_2_digit, a.date

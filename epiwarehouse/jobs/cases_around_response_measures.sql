WITH m AS (
  SELECT DISTINCT country, lower(trim(response_measure, ' ')) AS measure, date_start
  FROM response_measures
  WHERE country IS NOT NULL AND date_start IS NOT NULL AND trim(response_measure, ' ') <> ''
), daily AS (
  SELECT country, date, sum(daily_count) AS cases
  FROM cases_deaths WHERE indicator = 'confirmed cases' GROUP BY country, date
), sums AS (
  SELECT m.country, m.measure, m.date_start,
         CAST(sum(CASE WHEN d.date < m.date_start THEN d.cases END) AS BIGINT) AS cases_before,
         CAST(sum(CASE WHEN d.date >= m.date_start THEN d.cases END) AS BIGINT) AS cases_after
  FROM m LEFT JOIN daily d
    ON d.country = m.country AND d.date >= m.date_start - 14 AND d.date <= m.date_start + 13
  GROUP BY m.country, m.measure, m.date_start
)
SELECT *, CASE WHEN cases_before > 0
               THEN 100.0 * (cases_after - cases_before) / cases_before END AS change_pct
FROM sums

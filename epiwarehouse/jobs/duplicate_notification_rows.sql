-- Notification rows delivered more than once.
SELECT country, country_code, continent, population, indicator, daily_count, date, rate_14_day,
       source, snapshot_date, count(*) AS copies
FROM cases_deaths
GROUP BY ALL
HAVING count(*) > 1

-- Notification columns under the warehouse's names.
SELECT country, country_code AS country_code_3_digit, population, date AS reported_date,
       indicator, daily_count, source
FROM cases_deaths

-- Notification rows in Europe with a country.
SELECT * FROM cases_deaths WHERE continent = 'Europe' AND country IS NOT NULL

-- Notification rows whose continent is exactly Europe.
SELECT * FROM cases_deaths WHERE continent = 'Europe'

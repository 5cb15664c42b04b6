-- Notification rows with a country.
SELECT * FROM cases_deaths WHERE country IS NOT NULL

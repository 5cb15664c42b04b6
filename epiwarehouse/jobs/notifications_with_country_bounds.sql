-- Notification rows with their country's first and last date.
SELECT *,
       min(date) OVER (PARTITION BY country) AS first_date,
       max(date) OVER (PARTITION BY country) AS last_date
FROM cases_deaths
WHERE country IS NOT NULL

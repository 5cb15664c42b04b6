-- country:daily_count per notification row.
SELECT country, daily_count, country || ':' || CAST(daily_count AS VARCHAR) AS label
FROM cases_deaths

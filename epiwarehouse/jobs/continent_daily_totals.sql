-- Daily cases, deaths and reporting countries per lookup continent.
SELECT l.continent, f.date,
       CAST(sum(CASE WHEN f.indicator = 'confirmed cases' THEN f.daily_count END) AS BIGINT) AS cases,
       CAST(sum(CASE WHEN f.indicator = 'deaths' THEN f.daily_count END) AS BIGINT) AS deaths,
       count(DISTINCT f.country) AS reporting_countries
FROM cases_deaths f JOIN country_lookup l ON f.country = l.country
WHERE f.date IS NOT NULL
GROUP BY l.continent, f.date

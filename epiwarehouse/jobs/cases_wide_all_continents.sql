-- The whole notification feed pivoted to cases and deaths columns.
SELECT country, country_code, population, date, source,
       CAST(sum(CASE WHEN indicator = 'confirmed cases' THEN daily_count END) AS BIGINT) AS cases_count,
       CAST(sum(CASE WHEN indicator = 'deaths' THEN daily_count END) AS BIGINT) AS deaths_count
FROM cases_deaths
GROUP BY country, country_code, population, date, source

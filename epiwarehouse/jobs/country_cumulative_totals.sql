-- Totals, deaths per 100k and case fatality per lookup country.
WITH t AS (
    SELECT f.country, l.population,
           CAST(sum(CASE WHEN f.indicator = 'confirmed cases' THEN f.daily_count END) AS BIGINT) AS total_cases,
           CAST(sum(CASE WHEN f.indicator = 'deaths' THEN f.daily_count END) AS BIGINT) AS total_deaths
    FROM cases_deaths f JOIN country_lookup l ON f.country = l.country
    GROUP BY f.country, l.population
)
SELECT country, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) * 100000 / population AS deaths_per_100k,
       CASE WHEN total_cases > 0 AND total_deaths IS NOT NULL
            THEN CAST(total_deaths AS DOUBLE) * 100 / total_cases END AS case_fatality_pct
FROM t

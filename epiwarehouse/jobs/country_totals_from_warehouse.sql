-- Per-country totals over the cases_and_deaths table.
WITH cases_and_deaths AS (
    SELECT f.country,
           l.country_code_2_digit,
           f.country_code AS country_code_3_digit,
           f.population,
           f.date AS reported_date,
           CAST(sum(CASE WHEN f.indicator = 'confirmed cases' THEN f.daily_count END) AS BIGINT)
               AS cases_count,
           CAST(sum(CASE WHEN f.indicator = 'deaths' THEN f.daily_count END) AS BIGINT)
               AS deaths_count,
           f.source
    FROM cases_deaths f
    JOIN country_lookup l ON f.country = l.country
    WHERE f.continent = 'Europe' AND f.country IS NOT NULL
    GROUP BY f.country, l.country_code_2_digit, f.country_code, f.population, f.date, f.source
)
SELECT country,
       CAST(sum(cases_count) AS BIGINT) AS total_cases,
       CAST(sum(deaths_count) AS BIGINT) AS total_deaths,
       min(reported_date) AS first_reported_date,
       max(reported_date) AS last_reported_date,
       count(*) AS row_count
FROM cases_and_deaths
GROUP BY country

-- Weekly cases, deaths and cases per 100k per European country.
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
SELECT c.country, c.year_week,
       CAST(sum(c.cases_count) AS BIGINT) AS cases,
       CAST(sum(c.deaths_count) AS BIGINT) AS deaths,
       CAST(sum(c.cases_count) AS DOUBLE) * 100000 / max(l.population) AS cases_per_100k
FROM (SELECT *, strftime(reported_date, '%G-W%V') AS year_week
      FROM cases_and_deaths WHERE reported_date IS NOT NULL) c
JOIN country_lookup l ON c.country = l.country
GROUP BY c.country, c.year_week

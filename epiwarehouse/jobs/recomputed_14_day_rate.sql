-- Each country's 14-day notification rate per 100k for every day of its span.
WITH used AS (
    SELECT f.country, f.date, f.daily_count, l.population
    FROM cases_deaths f JOIN country_lookup l ON f.country = l.country
    WHERE f.indicator = 'confirmed cases' AND f.date IS NOT NULL
),
span AS (
    SELECT country, max(population) AS population, min(date) AS first, max(date) AS last
    FROM used GROUP BY country
),
days AS (
    SELECT country, population, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date
    FROM span
)
SELECT d.country, d.date,
       CAST(coalesce((SELECT sum(u.daily_count) FROM used u
                      WHERE u.country = d.country AND u.date BETWEEN d.date - 13 AND d.date), 0) AS BIGINT)
           AS cases_14d,
       CAST(coalesce((SELECT sum(u.daily_count) FROM used u
                      WHERE u.country = d.country AND u.date BETWEEN d.date - 13 AND d.date), 0) AS DOUBLE)
           * 100000 / d.population AS rate_per_100k
FROM days d

-- Feed country names matching no lookup name, with a likely match.
WITH names AS (
    SELECT 'cases_deaths' AS feed, country FROM cases_deaths
    UNION ALL SELECT 'hospital_admissions', country FROM hospital_admissions
    UNION ALL SELECT 'testing', country FROM testing
),
counts AS (
    SELECT feed, country, count(*) AS rows FROM names
    WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_lookup)
    GROUP BY feed, country
),
suggestions AS (
    SELECT lower(replace(country, '_', ' ')) AS norm, min(country) AS suggested_country
    FROM country_lookup GROUP BY 1
)
SELECT c.feed, c.country, c.rows, s.suggested_country
FROM counts c LEFT JOIN suggestions s ON lower(replace(c.country, '_', ' ')) = s.norm

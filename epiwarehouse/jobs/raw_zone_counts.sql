-- Rows of each raw copy.
SELECT 'cases_deaths' AS feed, count(*) AS row_count FROM cases_deaths
UNION ALL
SELECT 'hospital_admissions', count(*) FROM hospital_admissions
UNION ALL
SELECT 'testing', count(*) FROM testing
UNION ALL
SELECT 'response_measures', count(*) FROM response_measures
UNION ALL
SELECT 'country_lookup', count(*) FROM country_lookup
UNION ALL
SELECT 'dim_date', count(*) FROM dim_date
UNION ALL
SELECT 'population_by_age', count(*) FROM population_by_age

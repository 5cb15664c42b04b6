-- Rows per feed and the reason the products drop them, or kept.
WITH weeks AS (
    SELECT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
           min(date) AS week_start_date,
           max(date) AS week_end_date
    FROM dim_date
    GROUP BY 1
),
c AS (
    SELECT CASE WHEN coalesce(f.continent = 'Europe', false) = false THEN 'continent_not_europe'
                WHEN f.country IS NULL THEN 'country_null'
                WHEN l.country IS NULL THEN 'country_not_in_lookup'
                ELSE 'kept' END AS reason
    FROM cases_deaths f LEFT JOIN country_lookup l ON f.country = l.country
),
h AS (
    SELECT CASE WHEN l.country IS NULL THEN 'country_not_in_lookup'
                WHEN coalesce(starts_with(f.indicator, 'Daily') OR starts_with(f.indicator, 'Weekly'), false) = false
                    THEN 'indicator_not_routed'
                WHEN starts_with(f.indicator, 'Weekly') AND w.year_week IS NULL THEN 'week_not_in_calendar'
                ELSE 'kept' END AS reason
    FROM hospital_admissions f
    LEFT JOIN country_lookup l ON f.country = l.country
    LEFT JOIN weeks w ON f.year_week = w.year_week
),
t AS (
    SELECT CASE WHEN l.country IS NULL THEN 'country_not_in_lookup'
                WHEN w.year_week IS NULL THEN 'week_not_in_calendar'
                ELSE 'kept' END AS reason
    FROM testing f
    LEFT JOIN country_lookup l ON f.country = l.country
    LEFT JOIN weeks w ON f.year_week = w.year_week
)
SELECT 'cases_deaths' AS feed, reason, count(*) AS rows FROM c GROUP BY reason
UNION ALL SELECT 'hospital_admissions', reason, count(*) FROM h GROUP BY reason
UNION ALL SELECT 'testing', reason, count(*) FROM t GROUP BY reason

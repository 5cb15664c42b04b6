-- The weekly figures of every country side by side, from the feeds instead of the stored tables.
WITH weeks AS (
    SELECT DISTINCT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0')
           AS year_week
    FROM dim_date
),
cases AS (
    SELECT country, strftime(date, '%G-W%V') AS year_week,
           CAST(sum(daily_count) FILTER (indicator = 'confirmed cases') AS BIGINT) AS cases,
           CAST(sum(daily_count) FILTER (indicator = 'deaths') AS BIGINT) AS deaths
    FROM cases_deaths SEMI JOIN country_lookup USING (country)
    WHERE continent = 'Europe' AND date IS NOT NULL
    GROUP BY 1, 2
),
occupancy AS (
    SELECT country, date, sum(value) AS occupancy
    FROM hospital_admissions SEMI JOIN country_lookup USING (country)
    WHERE indicator = 'Daily hospital occupancy' AND date IS NOT NULL
    GROUP BY ALL HAVING sum(value) IS NOT NULL
),
peaks AS (
    SELECT country, strftime(date, '%G-W%V') AS year_week, max(occupancy) AS peak_occupancy
    FROM occupancy GROUP BY 1, 2
),
source_rates AS (
    SELECT country, year_week, source,
           sum(value) FILTER (indicator = 'Weekly new hospital admissions per 100k') AS rate
    FROM hospital_admissions SEMI JOIN country_lookup USING (country) SEMI JOIN weeks USING (year_week)
    WHERE starts_with(indicator, 'Weekly')
    GROUP BY ALL
),
rates AS (
    SELECT country, year_week, max(rate) AS highest_admission_rate FROM source_rates GROUP BY ALL
),
tests AS (
    SELECT country, year_week, CAST(sum(tests_done) AS BIGINT) AS tests,
           CAST(sum(new_cases) AS BIGINT) AS test_positives
    FROM testing SEMI JOIN country_lookup USING (country) SEMI JOIN weeks USING (year_week)
    GROUP BY ALL
),
cells AS (
    SELECT string_split(indic_geo, ',')[2] AS area,
           replace(string_split(indic_geo, ',')[1], 'PC_', '') AS band,
           TRY_CAST(trim(regexp_replace(y2019, '[a-z]', '', 'g')) AS DECIMAL(4,2)) AS share
    FROM population_by_age
),
elderly AS (
    SELECT l.country,
           CAST(sum(share) FILTER (band = 'Y65_79') + sum(share) FILTER (band = 'Y80_MAX')
                AS DECIMAL(15,2)) AS share_65_plus
    FROM cells JOIN country_lookup l ON area = l.country_code_2_digit
    GROUP BY l.country
)
SELECT country, year_week, cases, deaths, peak_occupancy, highest_admission_rate, tests,
       test_positives, share_65_plus
FROM cases FULL JOIN peaks USING (country, year_week) FULL JOIN rates USING (country, year_week)
     FULL JOIN tests USING (country, year_week) LEFT JOIN elderly USING (country)

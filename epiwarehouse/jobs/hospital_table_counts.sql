-- Rows of the two hospital tables.
WITH weeks AS (
    SELECT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
           min(date) AS week_start_date,
           max(date) AS week_end_date
    FROM dim_date
    GROUP BY 1
),
daily_hospital_admissions AS (
    SELECT h.country,
           l.country_code_2_digit,
           l.country_code_3_digit,
           l.population,
           h.date AS reported_date,
           sum(CASE WHEN h.indicator = 'Daily hospital occupancy' THEN h.value END)
               AS hospital_occupancy_count,
           sum(CASE WHEN h.indicator = 'Daily ICU occupancy' THEN h.value END)
               AS ICU_occupancy_count,
           h.source
    FROM hospital_admissions h
    JOIN country_lookup l ON h.country = l.country
    WHERE starts_with(h.indicator, 'Daily')
    GROUP BY h.country, l.country_code_2_digit, l.country_code_3_digit, l.population, h.date, h.source
),
weekly_hospital_admissions AS (
    SELECT h.country,
           l.country_code_2_digit,
           l.country_code_3_digit,
           l.population,
           h.year_week AS reported_year_week,
           w.week_start_date AS reported_week_start_date,
           w.week_end_date AS reported_week_end_date,
           sum(CASE WHEN h.indicator = 'Weekly new hospital admissions per 100k' THEN h.value END)
               AS new_hospital_occupancy_count,
           sum(CASE WHEN h.indicator = 'Weekly new ICU admissions per 100k' THEN h.value END)
               AS new_ICU_occupancy_count,
           h.source
    FROM hospital_admissions h
    JOIN country_lookup l ON h.country = l.country
    JOIN weeks w ON h.year_week = w.year_week
    WHERE starts_with(h.indicator, 'Weekly')
    GROUP BY h.country, l.country_code_2_digit, l.country_code_3_digit, l.population, h.year_week,
             w.week_start_date, w.week_end_date, h.source
)
SELECT 'daily_hospital_admissions' AS table_name, count(*) AS row_count FROM daily_hospital_admissions
UNION ALL
SELECT 'weekly_hospital_admissions', count(*) FROM weekly_hospital_admissions

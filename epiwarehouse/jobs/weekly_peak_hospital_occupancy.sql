-- Peak daily hospital occupancy per country and ISO week.
WITH daily_hospital_admissions AS (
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
per_day AS (
    SELECT country, reported_date, sum(hospital_occupancy_count) AS occupancy
    FROM daily_hospital_admissions WHERE reported_date IS NOT NULL
    GROUP BY country, reported_date
)
SELECT country, strftime(reported_date, '%G-W%V') AS year_week,
       max(occupancy) AS peak_occupancy, count(*) AS days_reported
FROM per_day WHERE occupancy IS NOT NULL
GROUP BY 1, 2

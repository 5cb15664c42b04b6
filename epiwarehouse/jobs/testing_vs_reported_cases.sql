-- Weekly tests and positivity beside the cases notified that week.
WITH weeks AS (
    SELECT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0') AS year_week,
           min(date) AS week_start_date,
           max(date) AS week_end_date
    FROM dim_date
    GROUP BY 1
),
testing_product AS (
    SELECT t.country,
           l.country_code_2_digit,
           l.country_code_3_digit,
           t.new_cases,
           t.tests_done,
           t.population,
           t.testing_rate,
           t.positivity_rate,
           t.year_week,
           w.week_start_date,
           w.week_end_date,
           t.testing_data_source
    FROM testing t
    JOIN country_lookup l ON t.country = l.country
    JOIN weeks w ON t.year_week = w.year_week
),
tests AS (
    SELECT t.country, t.year_week, max(t.week_start_date) AS s, max(t.week_end_date) AS e,
           CAST(sum(t.tests_done) AS BIGINT) AS tests,
           CAST(sum(t.new_cases) AS BIGINT) AS test_positives
    FROM testing_product t GROUP BY t.country, t.year_week
)
SELECT t.country, t.year_week, t.tests, t.test_positives,
       CASE WHEN t.tests <> 0 THEN CAST(t.test_positives AS DOUBLE) * 100 / t.tests END AS positivity_pct,
       (SELECT CAST(sum(c.daily_count) AS BIGINT) FROM cases_deaths c
        WHERE c.country = t.country AND c.indicator = 'confirmed cases'
          AND c.date BETWEEN t.s AND t.e) AS notified_cases
FROM tests t

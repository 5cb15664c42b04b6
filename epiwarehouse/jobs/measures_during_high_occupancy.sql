-- Measures in force during each run of weeks with above-average peak occupancy, by comparing every
-- run with every period of its country.
WITH per_day AS (
    SELECT country, date, sum(value) AS occupancy
    FROM hospital_admissions SEMI JOIN country_lookup USING (country)
    WHERE indicator = 'Daily hospital occupancy' AND date IS NOT NULL
    GROUP BY ALL HAVING sum(value) IS NOT NULL
),
weekly AS (
    SELECT country, CAST(date_trunc('week', date) AS DATE) AS monday, max(occupancy) AS peak
    FROM per_day GROUP BY ALL
),
high AS (
    SELECT * FROM weekly QUALIFY peak > avg(peak) OVER (PARTITION BY country)
),
runs AS (
    SELECT *, monday - CAST(7 * row_number() OVER (PARTITION BY country ORDER BY monday) AS INTEGER) AS run
    FROM high
),
periods AS (
    SELECT country, min(monday) AS period_start, max(monday) + 6 AS period_end, max(peak) AS peak_occupancy
    FROM runs GROUP BY country, run
),
used AS (
    SELECT DISTINCT country, lower(trim(response_measure, ' ')) AS response_measure, date_start,
           coalesce(date_end, DATE '9999-12-31') AS date_end
    FROM response_measures SEMI JOIN country_lookup USING (country)
    WHERE date_start IS NOT NULL AND trim(response_measure, ' ') <> ''
      AND (date_end IS NULL OR date_end >= date_start)
),
reached AS (
    SELECT *, max(date_end) OVER (PARTITION BY country, response_measure ORDER BY date_start, date_end
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS upto
    FROM used
),
numbered AS (
    SELECT *, count(*) FILTER (upto IS NULL OR date_diff('day', upto, date_start) > 1)
                  OVER (PARTITION BY country, response_measure ORDER BY date_start, date_end
                        ROWS UNBOUNDED PRECEDING) AS number
    FROM reached
),
measures AS (
    SELECT country, response_measure, min(date_start) AS measure_start, max(date_end) AS measure_end
    FROM numbered GROUP BY country, response_measure, number
)
SELECT country, period_start, period_end, peak_occupancy, response_measure, measure_start,
       nullif(measure_end, DATE '9999-12-31') AS measure_end,
       CAST(date_diff('day', greatest(period_start, measure_start), least(period_end, measure_end)) + 1
            AS INTEGER) AS shared_days
FROM periods JOIN measures USING (country)
WHERE measure_start <= period_end AND measure_end >= period_start

-- Periods of each country and measure: a start that no earlier row reaches opens one.
WITH used AS (
    SELECT m.country, l.country_code_2_digit, l.country_code_3_digit,
           lower(trim(m.response_measure, ' ')) AS response_measure, m.date_start,
           coalesce(m.date_end, DATE '9999-12-31') AS date_end, count(*) AS feed_rows
    FROM response_measures m JOIN country_lookup l ON m.country = l.country
    WHERE m.date_start IS NOT NULL AND trim(m.response_measure, ' ') <> ''
      AND (m.date_end IS NULL OR m.date_end >= m.date_start)
    GROUP BY ALL
),
reached AS (
    SELECT *, max(date_end) OVER (PARTITION BY country, response_measure ORDER BY date_start, date_end
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS upto
    FROM used
),
numbered AS (
    SELECT *, count(*) FILTER (upto IS NULL OR date_diff('day', upto, date_start) > 1)
                  OVER (PARTITION BY country, response_measure ORDER BY date_start, date_end
                        ROWS UNBOUNDED PRECEDING) AS period
    FROM reached
)
SELECT country, country_code_2_digit, country_code_3_digit, response_measure,
       min(date_start) AS date_start, nullif(max(date_end), DATE '9999-12-31') AS date_end,
       CAST(sum(feed_rows) AS BIGINT) AS feed_rows
FROM numbered
GROUP BY country, country_code_2_digit, country_code_3_digit, response_measure, period

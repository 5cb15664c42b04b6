-- Testing rows whose positivity or counts disagree, with the first reason found.
SELECT country, year_week, new_cases, tests_done, positivity_rate,
       CASE WHEN tests_done > 0 THEN CAST(new_cases AS DOUBLE) * 100 / tests_done END
           AS expected_positivity,
       reason, testing_data_source, snapshot_date
FROM (
    SELECT *,
           CASE WHEN new_cases > tests_done THEN 'more_cases_than_tests'
                WHEN tests_done = 0 AND positivity_rate IS NOT NULL THEN 'rate_without_tests'
                WHEN tests_done > 0
                     AND abs(positivity_rate - CAST(new_cases AS DOUBLE) * 100 / tests_done) > 0.01
                    THEN 'rate_mismatch'
           END AS reason
    FROM testing
)
WHERE reason IS NOT NULL

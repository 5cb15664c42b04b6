-- Cases of the four weeks up to 2023-12-31 as reported then, as expected then, and in the end.
WITH used AS (
    SELECT country, date, daily_count AS n, snapshot_date - date AS delay, snapshot_date
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND country IS NOT NULL AND daily_count IS NOT NULL
      AND snapshot_date - date BETWEEN 0 AND 28
),
landed AS (
    SELECT a, sum(n) FILTER (delay <= a) AS after, sum(n) FILTER (delay <= a - 1) AS before
    FROM used, range(1, 29) AS ages(a)
    WHERE date <= DATE '2023-12-31' - CAST(a AS INTEGER)
    GROUP BY a
),
factors AS (
    SELECT a, CASE WHEN after > 0 AND before > 0 THEN after / before ELSE 1 END AS factor FROM landed
),
counts AS (
    SELECT country, date,
           CAST(sum(n) FILTER (snapshot_date <= DATE '2023-12-31') AS BIGINT) AS reported_cases,
           CAST(sum(n) AS BIGINT) AS final_cases
    FROM used WHERE date BETWEEN DATE '2023-12-04' AND DATE '2023-12-31'
    GROUP BY ALL
)
SELECT country, date, reported_cases,
       reported_cases * coalesce((SELECT product(factor) FROM factors
                                  WHERE a > DATE '2023-12-31' - c.date), 1) AS expected_cases,
       final_cases
FROM counts c WHERE reported_cases IS NOT NULL

-- The versions of each cases row: its running totals per snapshot, without the unchanged ones.
WITH changes AS (
    SELECT f.country, l.country_code_2_digit, f.country_code, f.population, f.date, f.source,
           f.snapshot_date,
           sum(f.daily_count) FILTER (f.indicator = 'confirmed cases') AS cases,
           sum(f.daily_count) FILTER (f.indicator = 'deaths') AS deaths
    FROM cases_deaths f JOIN country_lookup l ON f.country = l.country
    WHERE f.continent = 'Europe'
    GROUP BY ALL
),
states AS (
    SELECT * EXCLUDE (cases, deaths),
           CAST(sum(cases) OVER so_far AS BIGINT) AS cases_count,
           CAST(sum(deaths) OVER so_far AS BIGINT) AS deaths_count
    FROM changes
    WINDOW so_far AS (PARTITION BY country, country_code, population, date, source
                      ORDER BY snapshot_date)
),
versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY country, country_code, population, date, source
                 ORDER BY snapshot_date)
    QUALIFY row_number() OVER w = 1
         OR cases_count IS DISTINCT FROM lag(cases_count) OVER w
         OR deaths_count IS DISTINCT FROM lag(deaths_count) OVER w
)
SELECT country, country_code_2_digit, country_code AS country_code_3_digit, population,
       date AS reported_date, cases_count, deaths_count, source, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY country, country_code, population, date, source
                                 ORDER BY snapshot_date) AS valid_to
FROM versions

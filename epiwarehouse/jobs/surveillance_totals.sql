-- Totals of every level of the report; the levels are told apart by what they add up over.
WITH used AS (
    SELECT l.continent, l.country, f.source, f.indicator, f.daily_count, f.date, l.population
    FROM cases_deaths f JOIN country_lookup l ON f.country = l.country
),
totals AS (
    SELECT grouping(continent) + grouping(country) + grouping(source) AS dropped,
           continent, country, source,
           CAST(sum(daily_count) FILTER (indicator = 'confirmed cases') AS BIGINT) AS cases,
           CAST(sum(daily_count) FILTER (indicator = 'deaths') AS BIGINT) AS deaths,
           count(DISTINCT date) AS reported_days,
           list_distinct(list({'c': country, 'p': population})) AS countries
    FROM used
    GROUP BY GROUPING SETS ((continent, country, source), (continent, country), (continent), ())
    HAVING count(*) > 0
)
SELECT ['source', 'country', 'continent', 'all'][dropped + 1] AS level, continent, country, source,
       cases, deaths, reported_days,
       CAST(list_sum(list_transform(countries, lambda x: x.p)) AS BIGINT) AS population,
       CAST(cases AS DOUBLE) * 100000
           / nullif(list_sum(list_transform(countries, lambda x: x.p)), 0) AS cases_per_100k
FROM totals

-- Share aged 65 and over beside deaths per 100k.
WITH shares AS (
    SELECT replace(string_split(indic_geo, ',')[1], 'PC_', '') AS age_band,
           string_split(indic_geo, ',')[2] AS area,
           TRY_CAST(trim(regexp_replace(y2019, '[a-z]', '', 'g')) AS DECIMAL(4,2)) AS share
    FROM population_by_age
),
population_product AS (
    SELECT l.country,
           l.country_code_2_digit,
           l.country_code_3_digit,
           l.population,
           s.age_group_0_14, s.age_group_15_24, s.age_group_25_49,
           s.age_group_50_64, s.age_group_65_79, s.age_group_80_max
    FROM (SELECT area,
           CAST(sum(CASE WHEN age_band = 'Y0_14' THEN share END) AS DECIMAL(14,2)) AS age_group_0_14,
           CAST(sum(CASE WHEN age_band = 'Y15_24' THEN share END) AS DECIMAL(14,2)) AS age_group_15_24,
           CAST(sum(CASE WHEN age_band = 'Y25_49' THEN share END) AS DECIMAL(14,2)) AS age_group_25_49,
           CAST(sum(CASE WHEN age_band = 'Y50_64' THEN share END) AS DECIMAL(14,2)) AS age_group_50_64,
           CAST(sum(CASE WHEN age_band = 'Y65_79' THEN share END) AS DECIMAL(14,2)) AS age_group_65_79,
           CAST(sum(CASE WHEN age_band = 'Y80_MAX' THEN share END) AS DECIMAL(14,2)) AS age_group_80_max
          FROM shares WHERE length(area) = 2 GROUP BY area) s
    JOIN country_lookup l ON s.area = l.country_code_2_digit
),
deaths AS (
    SELECT country, CAST(sum(daily_count) AS BIGINT) AS total_deaths
    FROM cases_deaths WHERE indicator = 'deaths' GROUP BY country
)
SELECT p.country,
       CAST(p.age_group_65_79 + p.age_group_80_max AS DECIMAL(15,2)) AS share_65_plus,
       d.total_deaths,
       CAST(d.total_deaths AS DOUBLE) * 100000 / p.population AS deaths_per_100k
FROM population_product p LEFT JOIN deaths d ON p.country = d.country

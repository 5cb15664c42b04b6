-- 2019 age shares pivoted to one row per area.
WITH shares AS (
    SELECT replace(string_split(indic_geo, ',')[1], 'PC_', '') AS age_band,
           string_split(indic_geo, ',')[2] AS area,
           TRY_CAST(trim(regexp_replace(y2019, '[a-z]', '', 'g')) AS DECIMAL(4,2)) AS share
    FROM population_by_age
)
SELECT area,
       CAST(sum(CASE WHEN age_band = 'Y0_14' THEN share END) AS DECIMAL(14,2)) AS age_group_0_14,
           CAST(sum(CASE WHEN age_band = 'Y15_24' THEN share END) AS DECIMAL(14,2)) AS age_group_15_24,
           CAST(sum(CASE WHEN age_band = 'Y25_49' THEN share END) AS DECIMAL(14,2)) AS age_group_25_49,
           CAST(sum(CASE WHEN age_band = 'Y50_64' THEN share END) AS DECIMAL(14,2)) AS age_group_50_64,
           CAST(sum(CASE WHEN age_band = 'Y65_79' THEN share END) AS DECIMAL(14,2)) AS age_group_65_79,
           CAST(sum(CASE WHEN age_band = 'Y80_MAX' THEN share END) AS DECIMAL(14,2)) AS age_group_80_max
FROM shares
GROUP BY area

-- The cross-tab key split into age group and area.
SELECT indic_geo AS key,
       replace(string_split(indic_geo, ',')[1], 'PC_', '') AS age_group,
       string_split(indic_geo, ',')[2] AS area
FROM population_by_age

-- The second part of each cross-tab key.
SELECT indic_geo AS key, string_split(indic_geo, ',')[2] AS area FROM population_by_age

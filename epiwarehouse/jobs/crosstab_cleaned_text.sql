-- Cross-tab keys without PC_ and 2019 cells without flag letters.
SELECT indic_geo AS key,
       regexp_replace(indic_geo, 'PC_', '', 'g') AS band_and_area,
       regexp_replace(y2019, '[a-z]', '', 'g') AS unflagged
FROM population_by_age

-- Cross-tab rows whose area after the first comma has two characters.
SELECT * FROM population_by_age WHERE length(CASE WHEN strpos(indic_geo, ',') > 0 THEN substr(indic_geo, strpos(indic_geo, ',') + 1) END) = 2

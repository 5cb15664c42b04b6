-- Cross-tab keys split at commas.
SELECT indic_geo AS key, string_split(indic_geo, ',') AS parts FROM population_by_age

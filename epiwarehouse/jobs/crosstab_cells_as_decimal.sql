-- 2019 cells read as decimal(4,2) after trimming.
SELECT indic_geo AS key, TRY_CAST(trim(y2019) AS DECIMAL(4,2)) AS share FROM population_by_age

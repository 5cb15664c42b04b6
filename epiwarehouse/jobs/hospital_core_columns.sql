-- The hospital columns the products read.
SELECT country, date, indicator, value, source FROM hospital_admissions

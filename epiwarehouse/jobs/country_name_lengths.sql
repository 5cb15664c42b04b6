-- Lookup countries with the length of their names.
SELECT country, CAST(length(country) AS INTEGER) AS name_length FROM country_lookup

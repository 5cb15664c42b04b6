-- Hospital rows with lookup codes and population by exact name.
SELECT h.*, l.country_code_2_digit, l.country_code_3_digit, l.population
FROM hospital_admissions h
JOIN country_lookup l ON h.country = l.country

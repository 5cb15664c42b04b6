-- All hospital rows, newest date first, NULL dates last.
SELECT * FROM hospital_admissions ORDER BY date DESC NULLS LAST

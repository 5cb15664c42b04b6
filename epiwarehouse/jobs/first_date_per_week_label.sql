-- Earliest reported date per hospital week label.
SELECT year_week, min(date) AS first_date FROM hospital_admissions GROUP BY year_week

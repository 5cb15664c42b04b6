-- Hospital rows with the ISO week label of their date.
SELECT *, strftime(date, '%G-W%V') AS iso_week FROM hospital_admissions

-- All testing rows, week label ascending, NULL labels first.
SELECT * FROM testing ORDER BY year_week ASC NULLS FIRST

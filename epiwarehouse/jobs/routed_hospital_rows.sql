-- Hospital rows routed to a daily or weekly branch by indicator prefix.
SELECT CASE WHEN starts_with(indicator, 'Daily') THEN 'daily' ELSE 'weekly' END AS branch, *
FROM hospital_admissions
WHERE starts_with(indicator, 'Daily') OR starts_with(indicator, 'Weekly')

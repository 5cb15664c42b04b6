-- Latest reported date per notification source.
SELECT source, max(date) AS last_date FROM cases_deaths GROUP BY source

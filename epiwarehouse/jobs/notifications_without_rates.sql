-- The notification feed without its 14-day rate.
SELECT * EXCLUDE (rate_14_day) FROM cases_deaths

-- Exact quantiles of positivity over the 13 weeks up to each week. Summaries answer the same as long
-- as a window has few values.
WITH weeks AS (
    SELECT year_week, row_number() OVER (ORDER BY year_week) AS week
    FROM (SELECT DISTINCT CAST(year AS VARCHAR) || '-W' || lpad(CAST(week_of_year AS VARCHAR), 2, '0')
                 AS year_week
          FROM dim_date)
),
used AS (
    SELECT t.country, t.year_week, w.week, t.positivity_rate
    FROM testing t SEMI JOIN country_lookup USING (country) JOIN weeks w USING (year_week)
    WHERE t.positivity_rate IS NOT NULL
),
ends AS (SELECT DISTINCT country, year_week, week FROM used)
SELECT e.country, e.year_week, count(*) AS rows,
       quantile_disc(u.positivity_rate, 0.5) AS median_positivity,
       quantile_disc(u.positivity_rate, 0.9) AS p90_positivity
FROM ends e JOIN used u ON u.country = e.country AND u.week BETWEEN e.week - 12 AND e.week
GROUP BY e.country, e.year_week

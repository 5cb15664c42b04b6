-- How each country-day case count changed after the first snapshot that reported it.
WITH per_snapshot AS (
    SELECT country, date, snapshot_date, CAST(sum(daily_count) AS BIGINT) AS count
    FROM cases_deaths
    WHERE indicator = 'confirmed cases' AND date IS NOT NULL
    GROUP BY country, date, snapshot_date
),
first AS (
    SELECT country, date, min(snapshot_date) AS first_snapshot_date
    FROM per_snapshot GROUP BY country, date
)
SELECT p.country, p.date,
       min(p.snapshot_date) AS first_snapshot_date,
       max(CASE WHEN p.snapshot_date = f.first_snapshot_date THEN p.count END) AS first_count,
       CAST(sum(p.count) AS BIGINT) AS final_count,
       count(*) AS snapshots,
       CAST(sum(p.count) AS BIGINT)
           - max(CASE WHEN p.snapshot_date = f.first_snapshot_date THEN p.count END) AS revision
FROM per_snapshot p
JOIN first f ON p.country IS NOT DISTINCT FROM f.country AND p.date = f.date
GROUP BY p.country, p.date

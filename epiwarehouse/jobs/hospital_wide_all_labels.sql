-- The whole hospital feed pivoted to one column per listed indicator.
SELECT country, date, source,
       sum(CASE WHEN indicator = 'Daily hospital occupancy' THEN value END) AS daily_hospital_occupancy,
       sum(CASE WHEN indicator = 'Daily ICU occupancy' THEN value END) AS daily_icu_occupancy,
       sum(CASE WHEN indicator = 'Weekly new hospital admissions per 100k' THEN value END)
           AS weekly_hospital_admissions_per_100k,
       sum(CASE WHEN indicator = 'Weekly new ICU admissions per 100k' THEN value END)
           AS weekly_icu_admissions_per_100k
FROM hospital_admissions
GROUP BY country, date, source

-- Whether each expected feed has landed.
WITH expected(feed) AS (
    VALUES ('cases_deaths'), ('hospital_admissions'), ('testing'), ('country_response'),
           ('country_lookup'), ('dim_date'), ('population_by_age')
),
landed AS (
    SELECT feed, count(*) AS file_count, sum(bytes) AS total_bytes,
           max(snapshot_date) AS newest_snapshot_date
    FROM landed_files WHERE bytes > 0 GROUP BY feed
)
SELECT e.feed,
       coalesce(l.file_count, 0) > 0 AS landed,
       CAST(coalesce(l.file_count, 0) AS BIGINT) AS file_count,
       CAST(coalesce(l.total_bytes, 0) AS BIGINT) AS total_bytes,
       l.newest_snapshot_date
FROM expected e LEFT JOIN landed l ON e.feed = l.feed

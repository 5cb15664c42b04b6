-- Each landing folder's newest non-empty snapshot.
WITH nonempty AS (SELECT * FROM landed_files WHERE bytes > 0),
newest AS (SELECT feed, max(snapshot_date) AS newest_snapshot_date FROM nonempty GROUP BY feed)
SELECT n.feed, n.newest_snapshot_date,
       count(*) AS files_in_newest,
       CAST(sum(f.bytes) AS BIGINT) AS bytes_in_newest,
       max(f.landed_at) AS last_landed_at
FROM newest n
JOIN nonempty f ON f.feed = n.feed AND f.snapshot_date = n.newest_snapshot_date
GROUP BY n.feed, n.newest_snapshot_date

-- Arrival day and folder day of each landed file.
SELECT path, CAST(landed_at AS DATE) AS landed_day,
       TRY_CAST(string_split(path, '/')[3] AS DATE) AS folder_day
FROM landed_files

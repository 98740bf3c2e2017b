-- The current version of every .json snapshot path, with the day its name states.
SELECT path, body, versions,
       CASE WHEN day_text <> '' THEN try_strptime(day_text, '%Y-%m-%d')::DATE END AS scraped_date
FROM (
    SELECT path, body,
           count(*) OVER (PARTITION BY path) AS versions,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS version_rank,
           regexp_extract(path, '(^|/)([0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9])\.json$', 2) AS day_text
    FROM snapshot_files
    WHERE path LIKE '%.json'
)
WHERE version_rank = 1

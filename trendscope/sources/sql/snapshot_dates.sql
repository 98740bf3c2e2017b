-- Dated snapshot files and their days.
SELECT path, scraped_date
FROM ({latest_snapshot_files})
WHERE scraped_date IS NOT NULL

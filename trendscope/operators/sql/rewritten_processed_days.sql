-- Stored days with at least one dated snapshot path written more than once.
SELECT scraped_date, CAST(count(*) AS BIGINT) AS rewritten_paths
FROM ({latest_snapshot_files})
WHERE scraped_date IS NOT NULL
  AND versions > 1
  AND scraped_date IN (SELECT scraped_date FROM signals WHERE scraped_date IS NOT NULL)
GROUP BY scraped_date

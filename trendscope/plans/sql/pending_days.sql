-- Days of dated snapshot files with no stored signal rows.
SELECT scraped_date, CAST(count(*) AS BIGINT) AS n_files
FROM ({latest_snapshot_files})
WHERE scraped_date IS NOT NULL
  AND scraped_date NOT IN (SELECT scraped_date FROM signals WHERE scraped_date IS NOT NULL)
GROUP BY scraped_date

-- Pending days (dated files, no stored signal row) without a corrupt dated file.
SELECT scraped_date
FROM ({latest_snapshot_files})
WHERE scraped_date IS NOT NULL
  AND scraped_date NOT IN (SELECT scraped_date FROM signals WHERE scraped_date IS NOT NULL)
GROUP BY scraped_date
HAVING bool_and(coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false))

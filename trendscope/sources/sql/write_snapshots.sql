-- Accepted raw records renumbered within their day by file path, then place in the file.
SELECT scraped_date,
       CAST(row_number() OVER (PARTITION BY scraped_date ORDER BY path, position) - 1 AS INTEGER) AS position,
       repo_name, description, language, stars_today, stars_total, topics, url, readme_snippet
FROM ({conformed_records})
WHERE NOT rejected

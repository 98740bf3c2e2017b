-- Signal rows: the record's name, stars and language with the answer's labels.
SELECT l.scraped_date, l.repo_name, coalesce(l.stars_today, 0) AS stars_today, l.language, l.category,
       f.tools, l.maturity, CAST(coalesce(l.confidence, 0.0) AS FLOAT) AS confidence,
       coalesce(l.use_case, '') AS use_case
FROM ({labelled_records}) AS l
JOIN ({fallback_tools}) AS f ON f.path = l.path AND f.position = l.position

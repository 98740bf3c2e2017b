-- Distinct model inputs (the five prompt texts) with their records and days.
SELECT repo_name,
       coalesce(nullif(description, ''), '(none)') AS description_text,
       coalesce(nullif(language, ''), '(unknown)') AS language_text,
       CASE WHEN len(topics) > 0 THEN array_to_string(topics, ', ') ELSE '(none)' END AS topics_text,
       CASE WHEN readme_snippet = '' THEN '(no README)' ELSE readme_snippet END AS readme_text,
       count(*) AS n_records,
       count(DISTINCT scraped_date) AS n_days
FROM ({conformed_records})
WHERE NOT rejected
GROUP BY ALL

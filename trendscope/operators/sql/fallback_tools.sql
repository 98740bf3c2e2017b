-- The model's tools, else [language], else the first three topics, else the name's last segment.
SELECT scraped_date, path, position, repo_name,
       CASE WHEN len(model_tools) > 0 THEN model_tools
            WHEN language IS NOT NULL AND language <> '' THEN [language]
            WHEN len(topics) > 0 THEN topics[1:3]
            ELSE [regexp_extract(repo_name, '([^/]*)$', 1)] END AS tools
FROM ({labelled_records})

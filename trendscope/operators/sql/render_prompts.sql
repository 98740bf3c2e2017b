-- The model input of each accepted record: the fixed instructions, then the record's
-- details as one JSON object with placeholders for missing fields.
WITH texts AS (
    SELECT scraped_date, path, position, repo_name,
           coalesce(nullif(description, ''), '(none)') AS description_text,
           coalesce(nullif(language, ''), '(unknown)') AS language_text,
           CASE WHEN len(topics) > 0 THEN array_to_string(topics, ', ') ELSE '(none)' END AS topics_text,
           CASE WHEN readme_snippet = '' THEN '(no README)' ELSE readme_snippet END AS readme_text,
           CAST({snippet_chars} AS INTEGER) AS snippet_chars
    FROM ({conformed_records})
    WHERE NOT rejected
)
SELECT *,
       '{prompt_intro}' || chr(10) || 'Repository: ' ||
       CAST(json_object('name', repo_name, 'description', description_text, 'language', language_text,
                        'topics', topics_text, 'readme_chars_shown', snippet_chars,
                        'readme', readme_text) AS VARCHAR) AS prompt
FROM texts

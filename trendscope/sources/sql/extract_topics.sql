-- Topic names of each captured topics response; [] for any failure.
WITH r AS (
    SELECT scraped_date, repo_name,
           CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc
    FROM ({latest_captures})
    WHERE kind = 'topics' AND attempt_rank = 1
),
typed AS (
    SELECT scraped_date, repo_name, doc,
           coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.names') = 'ARRAY', false) AS has_list
    FROM r
)
SELECT scraped_date, repo_name,
       CASE WHEN has_list
                 AND len(list_filter(json_type(CASE WHEN has_list THEN doc END, '$.names[*]'),
                                     lambda t: t <> 'VARCHAR')) = 0
            THEN json_extract_string(CASE WHEN has_list THEN doc END, '$.names[*]')
            ELSE CAST([] AS VARCHAR[]) END AS topics
FROM typed

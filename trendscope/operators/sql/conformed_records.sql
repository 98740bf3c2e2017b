-- Every record of a dated, non-empty snapshot file with its conformed fields when it
-- passes the raw schema, else the first failing check; plus a rejected flag.
WITH files AS (
    SELECT path, scraped_date, CASE WHEN json_valid(body) THEN body END AS body
    FROM ({latest_snapshot_files})
    WHERE scraped_date IS NOT NULL AND json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
),
records AS (
    SELECT path, scraped_date,
           unnest(json_extract(body, '$[*]')) AS rec,
           unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position
    FROM files
),
objects AS (
    SELECT path, scraped_date, position, json_type(rec) = 'OBJECT' AS is_object,
           CASE WHEN json_type(rec) = 'OBJECT' THEN rec END AS doc
    FROM records
),
typed AS (
    SELECT *,
           json_type(doc, '$.repo_name') AS name_t, json_type(doc, '$.description') AS desc_t,
           json_type(doc, '$.language') AS lang_t, json_type(doc, '$.url') AS url_t,
           json_type(doc, '$.stars_today') AS today_t, json_extract_string(doc, '$.stars_today') AS today_s,
           json_type(doc, '$.stars_total') AS total_t, json_extract_string(doc, '$.stars_total') AS total_s,
           json_type(doc, '$.topics') AS topics_t, json_type(doc, '$.readme_snippet') AS readme_t
    FROM objects
),
valued AS (
    SELECT *,
           CASE WHEN today_t IS NULL THEN 0
                WHEN today_t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(today_s AS INTEGER)
                WHEN today_t = 'DOUBLE' AND TRY_CAST(today_s AS DOUBLE) = floor(TRY_CAST(today_s AS DOUBLE))
                    THEN TRY_CAST(TRY_CAST(today_s AS DOUBLE) AS INTEGER)
                WHEN today_t = 'VARCHAR' AND regexp_matches(today_s, '^\s*[+-]?[0-9]+\s*$')
                    THEN TRY_CAST(trim(today_s) AS INTEGER) END AS stars_today,
           CASE WHEN total_t IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(total_s AS BIGINT)
                WHEN total_t = 'DOUBLE' AND TRY_CAST(total_s AS DOUBLE) = floor(TRY_CAST(total_s AS DOUBLE))
                    THEN TRY_CAST(TRY_CAST(total_s AS DOUBLE) AS BIGINT)
                WHEN total_t = 'VARCHAR' AND regexp_matches(total_s, '^\s*[+-]?[0-9]+\s*$')
                    THEN TRY_CAST(trim(total_s) AS BIGINT) END AS stars_total,
           CASE WHEN topics_t IS NULL THEN CAST([] AS VARCHAR[])
                WHEN topics_t = 'ARRAY'
                     AND len(list_filter(json_type(CASE WHEN topics_t = 'ARRAY' THEN doc END, '$.topics[*]'),
                                         lambda t: t <> 'VARCHAR')) = 0
                THEN json_extract_string(CASE WHEN topics_t = 'ARRAY' THEN doc END, '$.topics[*]') END AS topics
    FROM typed
),
checked AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'record is not an object'
                WHEN name_t IS DISTINCT FROM 'VARCHAR' THEN 'repo_name must be a string'
                WHEN desc_t IS NOT NULL AND desc_t NOT IN ('NULL', 'VARCHAR') THEN 'description must be a string or null'
                WHEN lang_t IS NOT NULL AND lang_t NOT IN ('NULL', 'VARCHAR') THEN 'language must be a string or null'
                WHEN stars_today IS NULL THEN 'stars_today must be an integer'
                WHEN total_t IS NOT NULL AND total_t <> 'NULL' AND stars_total IS NULL
                    THEN 'stars_total must be an integer or null'
                WHEN topics IS NULL THEN 'topics must be a list of strings'
                WHEN url_t IS NOT NULL AND url_t NOT IN ('NULL', 'VARCHAR') THEN 'url must be a string or null'
                WHEN readme_t IS NOT NULL AND readme_t <> 'VARCHAR' THEN 'readme_snippet must be a string'
           END AS error
    FROM valued
)
SELECT scraped_date, path, CAST(position AS INTEGER) AS position,
       CASE WHEN error IS NULL THEN json_extract_string(doc, '$.repo_name') END AS repo_name,
       CASE WHEN error IS NULL THEN json_extract_string(doc, '$.description') END AS description,
       CASE WHEN error IS NULL THEN json_extract_string(doc, '$.language') END AS language,
       CASE WHEN error IS NULL THEN stars_today END AS stars_today,
       CASE WHEN error IS NULL THEN stars_total END AS stars_total,
       CASE WHEN error IS NULL THEN topics END AS topics,
       CASE WHEN error IS NULL THEN json_extract_string(doc, '$.url') END AS url,
       CASE WHEN error IS NULL THEN coalesce(json_extract_string(doc, '$.readme_snippet'), '') END AS readme_snippet,
       error,
       error IS NOT NULL AS rejected
FROM checked

-- One row per item of each successful search response that is a JSON object.
WITH pages AS (
    SELECT scraped_date, page, CASE WHEN status = 200 AND json_valid(body) THEN body END AS doc
    FROM ({latest_captures})
    WHERE kind = 'search' AND attempt_rank = 1
),
listed AS (
    SELECT scraped_date, page, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.items') = 'ARRAY' THEN doc END AS doc
    FROM pages
),
items AS (
    SELECT scraped_date, page,
           unnest(json_extract(doc, '$.items[*]')) AS v,
           unnest(range(CAST(json_array_length(doc, '$.items') AS BIGINT))) AS item
    FROM listed
    WHERE doc IS NOT NULL
)
SELECT scraped_date, page, CAST(item AS INTEGER) AS item,
       CAST(row_number() OVER (PARTITION BY scraped_date ORDER BY page, item) - 1 AS INTEGER) AS position,
       coalesce(CASE WHEN json_type(v, '$.full_name') = 'VARCHAR' THEN json_extract_string(v, '$.full_name') END, '') AS repo_name,
       CASE WHEN json_type(v, '$.description') = 'VARCHAR' THEN json_extract_string(v, '$.description') END AS description,
       CASE WHEN json_type(v, '$.language') = 'VARCHAR' THEN json_extract_string(v, '$.language') END AS language,
       0 AS stars_today,
       CASE WHEN json_type(v, '$.stargazers_count') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(v, '$.stargazers_count') AS BIGINT) END AS stars_total,
       CASE WHEN json_type(v, '$.topics') = 'ARRAY' THEN json_extract_string(v, '$.topics[*]')
            ELSE CAST([] AS VARCHAR[]) END AS topics,
       CASE WHEN json_type(v, '$.html_url') = 'VARCHAR' THEN json_extract_string(v, '$.html_url') END AS url,
       TRY_CAST(json_extract_string(v, '$.created_at') AS TIMESTAMPTZ) AS created_at
FROM items

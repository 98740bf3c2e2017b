-- Each accepted record with its (day, repo)'s latest recorded answer: the response, or the
-- error when the call raised; no recorded call counts as raised with 'no response'.
WITH answers AS (
    SELECT scraped_date, repo_name, response, error
    FROM (
        SELECT *, row_number() OVER (PARTITION BY scraped_date, repo_name
                                     ORDER BY called_at DESC, response_id DESC) AS attempt_rank
        FROM model_responses
    )
    WHERE attempt_rank = 1
)
SELECT r.scraped_date, r.path, r.position, r.repo_name,
       CASE WHEN a.error IS NULL THEN a.response END AS response,
       CASE WHEN a.repo_name IS NULL THEN 'no response'
            WHEN a.error IS NOT NULL THEN a.error
            WHEN a.response IS NULL THEN 'no response' END AS error
FROM ({conformed_records}) AS r
LEFT JOIN answers AS a ON a.scraped_date = r.scraped_date AND a.repo_name = r.repo_name
WHERE NOT r.rejected

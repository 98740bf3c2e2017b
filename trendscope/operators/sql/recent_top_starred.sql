-- Per day, the top starred repositories created in the seven days up to it.
WITH days AS (
    SELECT CAST(d AS DATE) AS scraped_date
    FROM generate_series(DATE '{capture_start}', DATE '{capture_end}', INTERVAL 1 DAY) AS g(d)
),
ranked AS (
    SELECT d.scraped_date, r.repo_id, r.full_name, r.stargazers_count, r.created_at,
           row_number() OVER (PARTITION BY d.scraped_date
                              ORDER BY r.stargazers_count DESC, r.full_name ASC, r.repo_id ASC) AS rank
    FROM days AS d, repositories AS r
    WHERE CAST(timezone('UTC', r.created_at) AS DATE) > d.scraped_date - 7
      AND CAST(timezone('UTC', r.created_at) AS DATE) <= d.scraped_date
)
SELECT scraped_date, CAST(rank AS INTEGER) AS rank, repo_id, full_name, stargazers_count, created_at
FROM ranked
WHERE rank <= {snapshot_limit}

-- Every capture with its rank among the attempts for the same response key
-- (page for listing and search, repository for topics and readme); rank 1 is the response.
SELECT *,
       row_number() OVER (
           PARTITION BY scraped_date, kind,
                        CASE WHEN kind IN ('listing', 'search') THEN CAST(page AS VARCHAR) ELSE repo_name END
           ORDER BY fetched_at DESC, capture_id DESC
       ) AS attempt_rank
FROM captures

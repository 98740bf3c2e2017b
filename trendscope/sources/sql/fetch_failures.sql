-- Responses, failed responses and superseded attempts per day and kind.
SELECT scraped_date, kind,
       count(*) FILTER (WHERE attempt_rank = 1) AS responses,
       count(*) FILTER (WHERE attempt_rank = 1 AND status <> 200) AS failed,
       count(*) FILTER (WHERE attempt_rank > 1) AS superseded
FROM ({latest_captures})
GROUP BY scraped_date, kind

-- (day, repo) pairs stored more than once, and whether all copies are equal.
SELECT scraped_date, repo_name, CAST(count(*) AS BIGINT) AS n_rows,
       count(DISTINCT (stars_today, language, category, tools, maturity, confidence, use_case)) = 1 AS identical
FROM signals
GROUP BY scraped_date, repo_name
HAVING count(*) > 1

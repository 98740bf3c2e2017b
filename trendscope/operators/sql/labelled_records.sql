-- Accepted raw records joined to the accepted answer of their (day, repo).
SELECT r.scraped_date, r.path, r.position, r.repo_name, r.language, r.stars_today, r.topics,
       a.tools AS model_tools, a.category, a.maturity, a.confidence, a.use_case
FROM ({conformed_records}) AS r
JOIN ({accepted_answers}) AS a
  ON a.scraped_date = r.scraped_date AND a.repo_name = r.repo_name
WHERE NOT r.rejected AND NOT a.rejected

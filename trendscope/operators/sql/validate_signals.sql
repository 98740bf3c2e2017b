-- One row per (day, repo) answer: its labels, or why it was rejected.
SELECT scraped_date, repo_name, tools, category, maturity, confidence, use_case, reason
FROM ({answer_checks})

-- The answer checks with the reason reduced to a rejected flag.
SELECT scraped_date, repo_name, tools, category, maturity, confidence, use_case, reason IS NOT NULL AS rejected
FROM ({answer_checks})

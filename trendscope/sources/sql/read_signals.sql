-- Every signal row, unchanged.
SELECT scraped_date, repo_name, stars_today, language, category, tools, maturity, confidence, use_case FROM signals

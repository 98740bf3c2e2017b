-- One row per element of each signal row's tools array.
SELECT s.scraped_date, s.repo_name, s.category, s.maturity, s.stars_today, u.tool
FROM signals AS s, UNNEST(s.tools) AS u(tool)

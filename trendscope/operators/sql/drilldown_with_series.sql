-- Each drill-down tool's daily series with the tool's drill-down rank.
SELECT s.tool, s.scraped_date, s.appearances, d.rank
FROM ({tool_daily_series}) AS s
JOIN ({category_drilldown}) AS d ON s.tool IS NOT DISTINCT FROM d.tool

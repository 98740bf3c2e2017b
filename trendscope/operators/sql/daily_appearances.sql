-- Daily mentions of the most mentioned tool in the window.
WITH series AS ({tool_daily_series}),
top_tool AS (
    SELECT tool FROM series GROUP BY tool
    ORDER BY sum(appearances) DESC, tool ASC NULLS LAST LIMIT 1
)
SELECT s.scraped_date, s.appearances
FROM series AS s JOIN top_tool AS t ON s.tool IS NOT DISTINCT FROM t.tool

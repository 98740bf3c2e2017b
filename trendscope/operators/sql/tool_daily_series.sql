-- Mentions per (tool, day) inside the window, across categories.
SELECT u.tool, s.scraped_date, CAST(count(*) AS BIGINT) AS appearances
FROM signals AS s, UNNEST(s.tools) AS u(tool)
WHERE s.scraped_date >= DATE '{as_of}' - {window}
GROUP BY u.tool, s.scraped_date

-- Mentions and stars per day, tool, category and maturity.
SELECT scraped_date, tool, category, maturity, count(*) AS mentions, sum(stars_today)::BIGINT AS stars
FROM ({tool_mentions}) WHERE scraped_date IS NOT NULL GROUP BY ALL

-- The radar as it was on one day, without later signals: tiers and directions of all tools.
WITH signals AS (SELECT * FROM main.signals WHERE scraped_date <= DATE '{as_of}')
SELECT tool, category, maturity,
       CASE WHEN momentum_score > 1 THEN 'rising' WHEN momentum_score < 1 THEN 'cooling' WHEN momentum_score = 1 THEN 'level' END AS direction
FROM ({tool_momentum})

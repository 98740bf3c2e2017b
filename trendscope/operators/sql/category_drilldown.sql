-- One category's tools, ranked.
SELECT CAST(row_number() OVER (
           ORDER BY momentum_score DESC NULLS LAST, appearances DESC, tool ASC NULLS LAST
       ) AS INTEGER) AS rank,
       tool, maturity, momentum_score, appearances, last_7d, last_30d, avg_daily_stars
FROM ({tool_momentum})
WHERE category = '{category}'

-- Trailing 7- and 30-day mention counts per (tool, category).
SELECT tool, category, last_7d, last_30d FROM ({tool_momentum})

-- Mentions and rounded mean daily stars per (tool, category).
SELECT tool, category, appearances, avg_daily_stars FROM ({tool_momentum})

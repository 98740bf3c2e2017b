-- Most frequent maturity per (tool, category).
SELECT tool, category, maturity FROM ({tool_momentum})

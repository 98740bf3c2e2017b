-- Momentum rows with their place in the total order.
SELECT *, CAST(row_number() OVER (
    ORDER BY momentum_score DESC NULLS LAST, appearances DESC, tool ASC NULLS LAST, category ASC NULLS LAST
) AS INTEGER) AS rank
FROM ({tool_momentum})

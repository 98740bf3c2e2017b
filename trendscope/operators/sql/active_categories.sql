-- Sorted distinct categories of the momentum result.
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS pos
FROM (SELECT DISTINCT category FROM ({tool_momentum}) WHERE category IS NOT NULL)

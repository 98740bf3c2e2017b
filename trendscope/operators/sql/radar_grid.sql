-- Dense grid over surviving categories and surviving tiers, zero-filled.
WITH alive AS (
    SELECT * FROM ({category_momentum})
    WHERE momentum_score IS NOT NULL AND momentum_score >= {min_momentum}
),
cats AS (
    SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_pos
    FROM (SELECT DISTINCT category FROM alive)
),
tiers AS (
    SELECT maturity, CAST(tier_pos AS INTEGER) AS tier_pos FROM (VALUES
        ('emerging', 0), ('growing', 1), ('mainstream', 2), ('declining', 3)) AS v(maturity, tier_pos)
    WHERE maturity IN (SELECT maturity FROM alive)
)
SELECT t.maturity, c.category, coalesce(a.momentum_score, 0.0) AS momentum_score, c.category_pos, t.tier_pos
FROM cats AS c CROSS JOIN tiers AS t
LEFT JOIN alive AS a ON a.category = c.category AND a.maturity = t.maturity

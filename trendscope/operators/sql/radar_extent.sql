-- Radial scale from the best surviving category score.
SELECT round_even(greatest(max(momentum_score), 1.0) + 0.5, 1) AS extent
FROM ({category_momentum})
WHERE momentum_score IS NOT NULL AND momentum_score >= {min_momentum}
HAVING count(*) > 0

-- Momentum rows at or above the threshold.
SELECT * FROM ({tool_momentum}) WHERE momentum_score >= {min_momentum}

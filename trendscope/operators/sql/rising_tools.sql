-- Top rows at or above the threshold, ranked.
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (
        ORDER BY momentum_score DESC, appearances DESC, tool ASC NULLS LAST, category ASC NULLS LAST
    ) AS INTEGER) AS rank
    FROM ({tool_momentum})
    WHERE momentum_score IS NOT NULL AND momentum_score >= {min_momentum}
) WHERE rank <= {top_n}

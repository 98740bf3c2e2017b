-- Category roll-up of the tool momentum rows: exact half-even mean of scores.
WITH tm AS ({tool_momentum}),
grp AS (
    SELECT category, maturity,
           sum(CAST(round(momentum_score * 100) AS BIGINT)) AS cents,
           count(momentum_score) AS scored,
           count(tool) AS tools,
           sum(appearances) AS appearances
    FROM tm
    WHERE category IS NOT NULL AND maturity IS NOT NULL
    GROUP BY category, maturity
)
SELECT category, maturity,
       CASE WHEN scored = 0 THEN NULL
            ELSE CAST(round_even(CAST(cents AS DOUBLE) / scored, 0) AS DOUBLE) / 100 END AS momentum_score,
       CAST(tools AS BIGINT) AS tools,
       CAST(appearances AS BIGINT) AS appearances
FROM grp

-- Stored labels against those of accepted answers for the same day and repo.
WITH paired AS (
    SELECT s.category AS old_category, s.maturity AS old_maturity, v.category, v.maturity
    FROM signals AS s JOIN ({validate_signals}) AS v USING (scraped_date, repo_name)
    WHERE v.category IS NOT NULL
),
labels AS (
    SELECT 'category' AS field, old_category AS stored_value, category AS new_value FROM paired
    UNION ALL
    SELECT 'maturity', old_maturity, maturity FROM paired
)
SELECT *, pairs / sum(pairs) OVER (PARTITION BY field, stored_value) AS share
FROM (SELECT field, stored_value, new_value, count(*) AS pairs FROM labels GROUP BY ALL)

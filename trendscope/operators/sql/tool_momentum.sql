-- Each tool's momentum in a category, from sums per maturity tier by the age of mentions in days.
WITH tiers AS (
    SELECT tool, category, maturity, count(*) AS n, sum(stars_today) AS stars,
           count_if(age <= 7) AS week, count_if(age <= 30) AS month
    FROM (SELECT *, date_diff('day', scraped_date, DATE '{as_of}') AS age FROM ({tool_mentions}))
    WHERE age <= {window}
    GROUP BY ALL
),
tools AS (
    SELECT tool, category, sum(n) AS n, sum(stars) AS stars, sum(week) AS week, sum(month) AS month,
           first(maturity ORDER BY n DESC, maturity) FILTER (WHERE maturity IS NOT NULL) AS maturity
    FROM tiers GROUP BY ALL
)
SELECT tool, category, maturity, n::BIGINT AS appearances, round(stars::DOUBLE / n, 1) AS avg_daily_stars,
       week::BIGINT AS last_7d, month::BIGINT AS last_30d,
       round((week * 43)::DOUBLE / 10.0 / nullif(month, 0)::DOUBLE * 100) / 100 AS momentum_score
FROM tools

-- Tool momentum for each offered lookback window.
WITH windows AS (SELECT CAST(w AS INTEGER) AS "window" FROM (VALUES {windows}) AS v(w)),
exploded AS (
    SELECT s.scraped_date, s.category, s.maturity, s.stars_today, u.tool
    FROM signals AS s, UNNEST(s.tools) AS u(tool)
),
mention AS (
    SELECT windows."window", e.*
    FROM windows JOIN exploded AS e ON e.scraped_date >= DATE '{as_of}' - windows."window"
),
totals AS (
    SELECT "window", tool, category,
           count(*) AS appearances, round(avg(stars_today), 1) AS avg_daily_stars,
           count(*) FILTER (WHERE scraped_date >= DATE '{as_of}' - 7) AS last_7d,
           count(*) FILTER (WHERE scraped_date >= DATE '{as_of}' - 30) AS last_30d
    FROM mention GROUP BY "window", tool, category
),
tier_counts AS (
    SELECT "window", tool, category, maturity,
           row_number() OVER (PARTITION BY "window", tool, category ORDER BY count(*) DESC, maturity) AS pick
    FROM mention WHERE maturity IS NOT NULL
    GROUP BY "window", tool, category, maturity
)
SELECT t."window", t.tool, t.category, c.maturity,
       CAST(t.appearances AS BIGINT) AS appearances, t.avg_daily_stars,
       CAST(t.last_7d AS BIGINT) AS last_7d, CAST(t.last_30d AS BIGINT) AS last_30d,
       CASE WHEN t.last_30d = 0 THEN NULL
            ELSE round(CAST(t.last_7d * 43 AS DOUBLE) / 10.0 / t.last_30d * 100) / 100 END AS momentum_score
FROM totals AS t
LEFT JOIN tier_counts AS c
  ON c.pick = 1 AND c."window" = t."window"
 AND c.tool IS NOT DISTINCT FROM t.tool AND c.category IS NOT DISTINCT FROM t.category

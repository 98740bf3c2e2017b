-- Tool momentum replayed for each report day, seeing no later rows.
WITH days AS (
    SELECT CAST(d AS DATE) AS as_of FROM range(DATE '{start}', DATE '{end}' + 1, INTERVAL 1 DAY) AS r(d)
),
exploded AS (
    SELECT s.scraped_date, s.category, s.maturity, s.stars_today, u.tool
    FROM signals AS s, UNNEST(s.tools) AS u(tool)
),
mention AS (
    SELECT days.as_of, e.*
    FROM days JOIN exploded AS e
      ON e.scraped_date <= days.as_of AND e.scraped_date >= days.as_of - {window}
),
totals AS (
    SELECT as_of, tool, category,
           count(*) AS appearances,
           round(avg(stars_today), 1) AS avg_daily_stars,
           count(*) FILTER (WHERE scraped_date >= as_of - 7) AS last_7d,
           count(*) FILTER (WHERE scraped_date >= as_of - 30) AS last_30d
    FROM mention GROUP BY as_of, tool, category
),
tier_counts AS (
    SELECT as_of, tool, category, maturity,
           row_number() OVER (PARTITION BY as_of, tool, category ORDER BY count(*) DESC, maturity) AS pick
    FROM mention WHERE maturity IS NOT NULL
    GROUP BY as_of, tool, category, maturity
)
SELECT t.as_of, t.tool, t.category, c.maturity,
       CAST(t.appearances AS BIGINT) AS appearances, t.avg_daily_stars,
       CAST(t.last_7d AS BIGINT) AS last_7d, CAST(t.last_30d AS BIGINT) AS last_30d,
       CASE WHEN t.last_30d = 0 THEN NULL
            ELSE round(CAST(t.last_7d * 43 AS DOUBLE) / 10.0 / t.last_30d * 100) / 100 END AS momentum_score
FROM totals AS t
LEFT JOIN tier_counts AS c
  ON c.pick = 1 AND c.as_of = t.as_of
 AND c.tool IS NOT DISTINCT FROM t.tool AND c.category IS NOT DISTINCT FROM t.category

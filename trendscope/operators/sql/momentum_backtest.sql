-- Per report day and direction of momentum: mentions in the week before and the days after.
WITH scored AS ({momentum_by_day}),
outcome AS (
    SELECT s.as_of, s.momentum_score AS score, s.last_7d AS before, count(m.scraped_date) AS after
    FROM scored AS s
    LEFT JOIN ({tool_mentions}) AS m
      ON m.tool IS NOT DISTINCT FROM s.tool AND m.category IS NOT DISTINCT FROM s.category
     AND m.scraped_date > s.as_of AND m.scraped_date <= s.as_of + 8
    GROUP BY s.as_of, s.tool, s.category, s.momentum_score, s.last_7d
)
SELECT as_of, CASE sign(score - 1) WHEN 1 THEN 'rising' WHEN -1 THEN 'cooling' ELSE 'level' END AS direction,
       count(*) AS tools, sum(before)::BIGINT, sum(after)::BIGINT, count_if(after > before) AS grew
FROM outcome GROUP BY ALL

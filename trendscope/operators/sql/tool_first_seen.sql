-- Per tool: first day mentioned, mentions in the seven days from it, and all mentions.
WITH mentions AS (
    SELECT scraped_date, unnest(tools) AS tool FROM signals WHERE scraped_date IS NOT NULL
),
firsts AS (SELECT tool, min(scraped_date) AS first_seen FROM mentions GROUP BY tool)
SELECT f.tool, f.first_seen,
       CAST(count(*) FILTER (WHERE m.scraped_date < f.first_seen + 7) AS BIGINT) AS first_week_mentions,
       CAST(count(*) AS BIGINT) AS mentions
FROM mentions AS m JOIN firsts AS f ON m.tool IS NOT DISTINCT FROM f.tool
GROUP BY f.tool, f.first_seen

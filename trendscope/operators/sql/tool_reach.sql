-- Different repos that name a tool, for every report day and trailing window.
WITH named AS (SELECT DISTINCT scraped_date, repo_name, tool FROM (
    SELECT scraped_date, repo_name, unnest(tools) AS tool FROM signals) WHERE tool IS NOT NULL)
SELECT d::DATE AS as_of, w::INT AS window_days, tool, count(DISTINCT repo_name) AS repos
FROM range(DATE '{start}', DATE '{end}' + 1, INTERVAL 1 DAY) AS days(d), (VALUES {reach_windows}) AS windows(w),
     named WHERE scraped_date BETWEEN d::DATE - w AND d::DATE
GROUP BY ALL

-- Runs of successive collected days on which a repo is listed, one row per run.
WITH listed AS (SELECT DISTINCT repo_name, scraped_date FROM signals WHERE scraped_date BETWEEN DATE '{history_start}' AND DATE '{as_of}'),
days AS (SELECT scraped_date, lag(scraped_date) OVER (ORDER BY scraped_date) AS before FROM (SELECT DISTINCT scraped_date FROM listed)),
starts AS (
    SELECT l.repo_name, l.scraped_date, (NOT EXISTS (
        SELECT 1 FROM listed AS p WHERE p.repo_name = l.repo_name AND p.scraped_date = d.before))::INT AS new
    FROM listed AS l JOIN days AS d USING (scraped_date)
),
runs AS (SELECT *, sum(new) OVER (PARTITION BY repo_name ORDER BY scraped_date) AS run FROM starts)
SELECT repo_name, min(scraped_date) AS start_date, max(scraped_date) AS end_date, count(*) AS days
FROM runs GROUP BY repo_name, run

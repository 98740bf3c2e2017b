-- Distinct repos of every category on every day with rows, and their share of the day.
WITH kept AS (SELECT * FROM signals WHERE scraped_date BETWEEN DATE '{history_start}' AND DATE '{as_of}'),
cells AS (
    SELECT d.scraped_date, c.category,
           (SELECT count(DISTINCT k.repo_name) FROM kept AS k
            WHERE k.scraped_date = d.scraped_date AND k.category IS NOT DISTINCT FROM c.category) AS repos
    FROM (SELECT DISTINCT scraped_date FROM kept) AS d, (SELECT DISTINCT category FROM kept) AS c
)
SELECT *, repos / sum(repos) OVER (PARTITION BY scraped_date) AS share FROM cells

-- Per workable day: accepted records, rejected records, rows written and failures; plus totals.
WITH days AS ({workable_days}),
records AS (
    SELECT scraped_date, count(*) FILTER (WHERE NOT rejected) AS repos, count(*) FILTER (WHERE rejected) AS rejects
    FROM ({conformed_records}) GROUP BY scraped_date
),
written AS (SELECT scraped_date, count(*) AS written FROM ({assemble_signals}) GROUP BY scraped_date),
per_day AS (
    SELECT d.scraped_date, coalesce(r.repos, 0) AS repos, coalesce(r.rejects, 0) AS rejects,
           coalesce(w.written, 0) AS written
    FROM days AS d
    LEFT JOIN records AS r ON r.scraped_date = d.scraped_date
    LEFT JOIN written AS w ON w.scraped_date = d.scraped_date
)
SELECT scraped_date, CAST(repos AS BIGINT) AS repos, CAST(rejects AS BIGINT) AS rejects,
       CAST(written AS BIGINT) AS written, CAST(repos - written AS BIGINT) AS failures
FROM per_day
UNION ALL
SELECT NULL, CAST(coalesce(sum(repos), 0) AS BIGINT), CAST(coalesce(sum(rejects), 0) AS BIGINT),
       CAST(coalesce(sum(written), 0) AS BIGINT), CAST(coalesce(sum(repos - written), 0) AS BIGINT)
FROM per_day

-- Each day's release: with the last collector's file, or 24 hours after the first one.
-- {first_records} holds the records of each path's first version.
WITH arrivals AS (
    SELECT path, modified_at, regexp_replace(path, '/?[^/]*$', '') AS collector,
           try_strptime(regexp_extract(path, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\.json$', 2), '%Y-%m-%d')::DATE AS scraped_date
    FROM (SELECT path, min(modified_at) AS modified_at FROM snapshot_files GROUP BY path)
    WHERE regexp_matches(path, '(^|/)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\.json$')
),
dated AS (SELECT * FROM arrivals WHERE scraped_date IS NOT NULL),
days AS (
    SELECT scraped_date, min(modified_at) + INTERVAL 24 HOUR AS deadline, max(modified_at) AS last_file,
           count(DISTINCT collector) = (SELECT count(DISTINCT collector) FROM dated) AS all_delivered
    FROM dated GROUP BY scraped_date
),
released AS (
    SELECT scraped_date, least(deadline, CASE WHEN all_delivered THEN last_file ELSE deadline END) AS released_at,
           all_delivered AND last_file <= deadline AS complete
    FROM days
),
record_counts AS (SELECT path, count(*) AS records FROM ({first_records}) WHERE NOT rejected GROUP BY path)
SELECT r.scraped_date, r.released_at, r.complete,
       count(*) FILTER (WHERE d.modified_at <= r.released_at) AS files,
       CAST(coalesce(sum(c.records) FILTER (WHERE d.modified_at <= r.released_at), 0) AS BIGINT) AS records,
       count(*) FILTER (WHERE d.modified_at > r.released_at) AS late_files
FROM released AS r JOIN dated AS d USING (scraped_date) LEFT JOIN record_counts AS c USING (path)
GROUP BY r.scraped_date, r.released_at, r.complete

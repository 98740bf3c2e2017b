-- Rejected answers per day and first failing check (raised calls counted together).
SELECT scraped_date,
       CASE WHEN error IS NOT NULL THEN 'call raised' ELSE reason END AS reason,
       count(*) AS answers
FROM ({answer_checks})
WHERE reason IS NOT NULL
GROUP BY ALL

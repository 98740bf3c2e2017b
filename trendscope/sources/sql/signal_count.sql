-- Number of signal rows.
SELECT CAST(count(*) AS BIGINT) AS n_rows FROM signals

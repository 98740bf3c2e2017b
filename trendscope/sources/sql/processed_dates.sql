-- Distinct non-NULL days in the signal table.
SELECT DISTINCT scraped_date FROM signals WHERE scraped_date IS NOT NULL

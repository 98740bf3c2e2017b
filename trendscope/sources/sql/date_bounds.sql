-- First and last non-NULL day.
SELECT min(scraped_date) AS min_date, max(scraped_date) AS max_date FROM signals

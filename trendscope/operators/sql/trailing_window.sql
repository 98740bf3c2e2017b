-- Signal rows on or after the window's first day, open above.
SELECT * FROM signals WHERE scraped_date >= DATE '{as_of}' - {window}

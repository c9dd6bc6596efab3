-- uses: evaluation_feed
SELECT * FROM evaluation_feed WHERE scraped_date > '2026-08-20'

-- uses: main_captures
WITH gaps AS (
    SELECT external_job_id, scraped_date,
        scraped_date - lag(scraped_date) OVER (PARTITION BY external_job_id ORDER BY scraped_date) AS gap
    FROM main_captures WHERE external_job_id IS NOT NULL AND scraped_date IS NOT NULL
)
SELECT external_job_id, min(scraped_date) AS spell_start, max(scraped_date) AS spell_end, count(*) AS capture_count
FROM (SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY external_job_id ORDER BY scraped_date) AS spell FROM gaps)
GROUP BY external_job_id, spell

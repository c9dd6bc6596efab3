-- uses: main_captures
SELECT title, count(*) AS capture_count, job_category, is_kept FROM main_captures GROUP BY ALL

-- uses: evaluation_feed
SELECT row_number() OVER (ORDER BY posted_date DESC NULLS LAST, external_job_id)::INT AS position,
    external_job_id, title, employer, location, url, job_category, posted_date
FROM evaluation_feed ORDER BY 1 LIMIT 4

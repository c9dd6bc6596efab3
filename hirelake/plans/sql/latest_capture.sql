-- uses: main_captures
SELECT external_job_id, source_platform, title, employer, description, url, location, seniority_raw, origin_site_raw,
    posted_date, scraped_date, source_file, _ingested_at
FROM main_captures WHERE external_job_id IS NOT NULL AND precedence = 1

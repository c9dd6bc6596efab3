-- uses: relevant_winners
SELECT external_job_id, source_platform, title, employer, description, url, location, seniority_raw, origin_site_raw,
    posted_date, scraped_date, source_file, _ingested_at, job_category, origin_site, capture_method, language_guess
FROM relevant_winners

-- uses: main_postings
SELECT n.external_job_id AS network_job_id,
    first(p.external_job_id ORDER BY abs(n.scraped_date - p.scraped_date), p.external_job_id) AS portal_job_id,
    min(abs(n.scraped_date - p.scraped_date))::INT AS days_apart, count(p.external_job_id) AS candidate_count
FROM relevant_winners n LEFT JOIN main_postings p
    ON n.folded_title = p.folded_title AND n.folded_employer = p.folded_employer
    AND n.folded_location = p.folded_location AND abs(n.scraped_date - p.scraped_date) <= 30
WHERE n.source_platform = 'network' GROUP BY ALL

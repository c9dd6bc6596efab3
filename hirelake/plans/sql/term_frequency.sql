-- uses: term_mentions
SELECT canonical_term, count(external_job_id) AS posting_count,
    count(external_job_id) / nullif((SELECT count(*) FROM main_postings), 0) AS posting_share
FROM technology_terms LEFT JOIN term_mentions USING (canonical_term) GROUP BY canonical_term

-- uses: term_mentions
SELECT job_category, seniority,
    row_number() OVER (PARTITION BY job_category, seniority ORDER BY count(*) DESC, canonical_term)::INT AS position,
    canonical_term, count(*) AS posting_count, count(*) / total AS posting_share
FROM (SELECT *, count(*) OVER (PARTITION BY job_category, seniority) AS total FROM main_postings)
JOIN term_mentions USING (external_job_id)
GROUP BY job_category, seniority, canonical_term, total QUALIFY position <= 10

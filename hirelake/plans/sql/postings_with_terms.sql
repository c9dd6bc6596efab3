-- uses: posting_technologies
SELECT external_job_id, title, employer, mentioned_technologies
FROM posting_technologies JOIN main_postings USING (external_job_id)
WHERE list_has_all(mentioned_technologies, ['databricks', 'python'])

-- uses: clean_postings, main_captures
SELECT external_job_id, p.title, coalesce(length(p.description), 0)::INT AS description_length, p.source_file,
    length(c.description)::INT AS fullest_length, c.source_file AS fullest_file
FROM clean_postings p JOIN main_captures c USING (external_job_id)
WHERE 2 * description_length < fullest_length
QUALIFY row_number() OVER (PARTITION BY external_job_id ORDER BY fullest_length DESC, fullest_file DESC) = 1

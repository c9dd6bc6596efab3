-- The winning capture of each posting of both feeds, if its title is kept.
-- uses: classified_captures
SELECT * FROM classified_captures WHERE external_job_id IS NOT NULL AND precedence = 1 AND is_kept

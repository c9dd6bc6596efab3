-- uses: main_captures
SELECT DISTINCT p.external_job_id AS portal_job_id, n.external_job_id AS network_job_id
FROM main_captures p JOIN classified_captures n USING (folded_title, folded_employer, folded_location)
WHERE n.source_platform = 'network' AND p.is_kept AND n.is_kept
    AND p.external_job_id IS NOT NULL AND n.external_job_id IS NOT NULL
    AND n._ingested_at BETWEEN p._ingested_at - INTERVAL 72 HOUR AND p._ingested_at + INTERVAL 72 HOUR

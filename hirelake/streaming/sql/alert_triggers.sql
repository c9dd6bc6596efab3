-- Every capture that triggers an alert for a watched term. An alert names any one of them.
-- uses: main_captures
SELECT DISTINCT external_job_id, canonical_term, source_file
FROM main_captures JOIN technology_terms ON regexp_matches(search_text, match_pattern)
WHERE external_job_id IS NOT NULL AND is_kept AND canonical_term IN ('databricks', 'python', 'agent_wharf')

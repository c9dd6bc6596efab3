-- One row per posting and dictionary term that it mentions.
-- uses: main_postings
SELECT external_job_id, canonical_term
FROM main_postings JOIN technology_terms ON regexp_matches(search_text, match_pattern)

-- uses: dictionary_load, posting_technologies
WITH edition AS MATERIALIZED (
    SELECT * FROM dictionary_load WHERE status = 'ok'
), retagged AS (
    SELECT external_job_id, list(canonical_term ORDER BY canonical_term) AS terms
    FROM main_postings JOIN edition ON regexp_matches(search_text, match_pattern) GROUP BY ALL
), compared AS (
    SELECT external_job_id, coalesce(mentioned_technologies, []) AS old_terms, coalesce(terms, []) AS new_terms
    FROM posting_technologies FULL JOIN retagged USING (external_job_id)
)
SELECT external_job_id, [term FOR term IN new_terms IF term NOT IN old_terms] AS added_terms,
    [term FOR term IN old_terms IF term NOT IN new_terms] AS removed_terms, new_terms
FROM compared WHERE old_terms <> new_terms

-- uses: posting_technologies
WITH RECURSIVE subsets AS (
    SELECT external_job_id, [canonical_term] AS terms FROM term_mentions
    UNION ALL
    SELECT external_job_id, list_append(terms, canonical_term)
    FROM subsets JOIN term_mentions USING (external_job_id) WHERE canonical_term > terms[-1]
    QUALIFY count(*) OVER (PARTITION BY terms, canonical_term)
        >= greatest(2, (SELECT count(*) FROM posting_technologies) / 500)
), stacks AS (
    SELECT terms, count(*) AS n FROM subsets WHERE len(terms) > 1 GROUP BY terms
)
SELECT array_to_string(terms, ',') AS stack_terms, len(terms)::INT AS stack_size, n AS posting_count,
    n / (SELECT count(*) FROM posting_technologies) AS support,
    NOT EXISTS (FROM stacks larger WHERE len(larger.terms) = len(s.terms) + 1 AND list_has_all(larger.terms, s.terms))
        AS is_maximal
FROM stacks s

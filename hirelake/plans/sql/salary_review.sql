-- uses: clean_postings
WITH parts AS (
    SELECT *, '(DKK|USD|EUR|NOK|SEK|GBP|\$|€|£)' AS c, '\d[\d.,]*\s?[Kk]?' AS a, '\s*(-{1,3}|–|—|to)\s*' AS s
    FROM clean_postings
)
SELECT external_job_id,
    regexp_extract_all(description, c || '\s?' || a || s || c || '?\s?' || a)[1] AS leading_match,
    regexp_extract_all(description, a || s || a || '\s?' || c)[1] AS trailing_match,
    regexp_extract_all(description, a || '\s?' || c || s || a || '\s?' || c)[1] AS per_amount_match,
    CASE WHEN leading_match IS NOT NULL THEN 'leading' WHEN trailing_match IS NOT NULL THEN 'trailing'
        WHEN per_amount_match IS NOT NULL THEN 'per_amount' ELSE 'none' END AS chosen_shape
FROM parts WHERE regexp_matches(description, c)

-- uses: posting_technologies
WITH compared AS (
    SELECT *,
        [term FOR term IN mentioned_technologies IF term IN ('python', 'databricks', 'tarnql', 'emberjet', 'nimbrava')]
            AS matched_terms,
        [term FOR term IN mentioned_technologies IF term NOT IN matched_terms] AS missing_terms
    FROM main_postings JOIN posting_technologies USING (external_job_id) WHERE language_guess = 'english'
)
SELECT job_category, row_number() OVER (
        PARTITION BY job_category
        ORDER BY len(matched_terms) DESC, len(missing_terms), posted_date DESC NULLS LAST, external_job_id
    )::INT AS position,
    external_job_id, title, employer, posted_date, matched_terms, missing_terms
FROM compared WHERE len(matched_terms) > 0 QUALIFY position <= 20

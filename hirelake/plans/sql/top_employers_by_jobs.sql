-- uses: linkable_postings, employer_name_groups
WITH RECURSIVE postings AS (
    SELECT * FROM linkable_postings LEFT JOIN employer_name_groups USING (employer) WHERE source_platform = 'portal'
), links AS (
    SELECT a.name AS a, b.name AS b FROM postings a JOIN postings b USING (address)
    UNION SELECT a.name, b.name FROM postings a JOIN postings b USING (folded_title, canonical_employer, folded_description)
    WHERE a.folded_employer IS NOT NULL
), reach AS (
    SELECT name, name AS member FROM postings UNION SELECT name, b FROM reach JOIN links ON member = a
), jobs AS (
    SELECT canonical_employer, job, count(*) AS postings
    FROM postings JOIN (SELECT name, min(member) AS job FROM reach GROUP BY name) USING (name)
    WHERE canonical_employer IS NOT NULL GROUP BY ALL HAVING min(posted_date) BETWEEN '2026-07-01' AND '2026-07-31'
)
SELECT canonical_employer, count(*) AS job_count, sum(postings)::BIGINT AS posting_count
FROM jobs GROUP BY ALL ORDER BY job_count DESC, canonical_employer LIMIT 10

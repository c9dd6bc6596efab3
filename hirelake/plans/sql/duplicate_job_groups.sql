-- uses: linkable_postings
WITH RECURSIVE postings AS (
    FROM linkable_postings
), links AS (
    SELECT a.name AS a, b.name AS b FROM postings a JOIN postings b USING (address)
    UNION SELECT a.name, b.name FROM postings a JOIN postings b USING (folded_title, folded_employer, folded_description)
), reach AS (
    SELECT name, name AS member FROM postings UNION SELECT name, b FROM reach JOIN links ON member = a
)
SELECT source_platform, external_job_id, group_id, group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY _ingested_at DESC, name) = 1 AS is_kept
FROM postings JOIN (SELECT name, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY name) USING (name)

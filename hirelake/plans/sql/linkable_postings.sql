-- The relevant postings of both feeds with what can show two of them to be one job.
-- uses: relevant_winners
SELECT *, source_platform || ':' || external_job_id AS name,
    nullif(rtrim(regexp_extract(url, '^[^?#]*'), '/'), '') AS address,
    nullif(trim(regexp_replace(lower(description), '[[:space:]]+', ' ', 'g'), ' '), '') AS folded_description,
    regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+') AS words
FROM relevant_winners

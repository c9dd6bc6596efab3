WITH null_counts AS (
    SELECT column_name, n FROM (SELECT count(*) - count(COLUMNS(*)) FROM portal_captures) UNPIVOT (
        n FOR column_name IN (id, title, company, description, url, source, date, location, level, portal_job_id))
), ids AS (
    SELECT count(*) AS n FROM portal_captures WHERE portal_job_id IS NOT NULL GROUP BY portal_job_id HAVING n > 1
), ids_in_file AS (
    SELECT count(*) AS n FROM portal_captures WHERE portal_job_id IS NOT NULL
    GROUP BY source_file, portal_job_id HAVING n > 1
), methods AS (
    SELECT regexp_extract_all(source, '\(([^)]+)\)', 1)[1] AS method FROM portal_captures
)
SELECT column_name, 'not_null' AS check_name, n AS failures, n AS failing_rows FROM null_counts
UNION ALL SELECT 'portal_job_id', 'unique', count(*), coalesce(sum(n), 0)::BIGINT FROM ids
UNION ALL SELECT 'source_file,portal_job_id', 'unique', count(*), coalesce(sum(n), 0)::BIGINT FROM ids_in_file
UNION ALL SELECT 'source_platform', 'accepted_values', count(DISTINCT source_platform), count(*)
FROM portal_captures WHERE source_platform <> 'portal'
UNION ALL SELECT 'capture_method', 'accepted_values', count(DISTINCT method), count(*)
FROM methods WHERE method NOT IN ('Crawler', 'Direct', 'Websites')

-- uses: main_captures
WITH uploads AS (
    SELECT * FROM main_captures WHERE external_job_id IS NOT NULL
    QUALIFY precedence = min(precedence) OVER (PARTITION BY external_job_id, _ingested_at)
), changes AS (
    SELECT *, [title, employer, description, location] IS DISTINCT FROM
        lag([title, employer, description, location]) OVER (PARTITION BY external_job_id ORDER BY _ingested_at) AS is_new
    FROM uploads
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY external_job_id ORDER BY _ingested_at)::INT AS version_no FROM changes
)
SELECT external_job_id, version_no, min(_ingested_at) AS valid_from,
    lead(min(_ingested_at)) OVER (PARTITION BY external_job_id ORDER BY version_no) AS valid_to,
    count(*) AS upload_count, title, employer, description, location
FROM numbered GROUP BY external_job_id, version_no, title, employer, description, location

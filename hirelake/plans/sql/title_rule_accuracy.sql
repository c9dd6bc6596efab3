-- uses: main_captures
WITH labels AS (
    SELECT portal_job_id AS external_job_id, arg_max(role_label, (reviewed_at, review_id)) AS role_label
    FROM posting_reviews WHERE role_label IS NOT NULL GROUP BY ALL
), titles AS (
    SELECT role_label, if(is_kept, job_category, 'irrelevant') AS rule_result, title, count(*) AS n
    FROM main_captures JOIN labels USING (external_job_id) WHERE precedence = 1 GROUP BY ALL
)
SELECT role_label, rule_result, sum(n)::BIGINT AS posting_count,
    sum(n) / sum(sum(n)) OVER (PARTITION BY role_label) AS label_share,
    first(title ORDER BY title IS NULL, n DESC, title) AS commonest_title
FROM titles GROUP BY role_label, rule_result

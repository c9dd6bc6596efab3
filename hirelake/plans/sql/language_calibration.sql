-- uses: main_captures
WITH labels AS (
    SELECT portal_job_id AS external_job_id, arg_max(language_label, (reviewed_at, review_id)) = 'danish' AS is_danish
    FROM posting_reviews WHERE language_label IS NOT NULL GROUP BY ALL
), examples AS (
    SELECT markers, is_danish FROM main_captures JOIN labels USING (external_job_id) WHERE precedence = 1
)
SELECT threshold::INT AS threshold,
    count(*) FILTER (markers >= threshold AND is_danish) AS true_positives,
    count(*) FILTER (markers >= threshold AND NOT is_danish) AS false_positives,
    count(*) FILTER (markers < threshold AND is_danish) AS false_negatives,
    count(*) FILTER (markers < threshold AND NOT is_danish) AS true_negatives,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1,
    threshold = 10 AS is_current
FROM range(1, 31) AS thresholds (threshold) LEFT JOIN examples ON true GROUP BY thresholds.threshold

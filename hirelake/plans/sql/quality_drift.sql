-- uses: main_captures
WITH faults AS (
    SELECT date_trunc('week', scraped_date)::DATE AS week_start, external_job_id IS NULL AS null_key,
        title IS NULL AS null_title, employer IS NULL AS null_employer, description IS NULL AS null_description,
        posted_date IS NULL AS bad_date
    FROM main_captures WHERE scraped_date IS NOT NULL
), weeks AS (
    SELECT week_start, metric, count(*) FILTER (is_fault) AS fault_count, count(*) AS capture_count
    FROM faults UNPIVOT (is_fault FOR metric IN (null_key, null_title, null_employer, null_description, bad_date))
    GROUP BY ALL
)
SELECT w.week_start, w.metric, w.fault_count, w.capture_count, w.fault_count / w.capture_count AS fault_rate,
    sum(b.fault_count) / sum(b.capture_count) AS baseline_rate,
    coalesce(10 * abs(w.fault_count * sum(b.capture_count) - sum(b.fault_count) * w.capture_count)
        > w.capture_count * sum(b.capture_count), false) AS is_drift
FROM weeks w LEFT JOIN weeks b ON w.metric = b.metric AND w.week_start - b.week_start BETWEEN 7 AND 28
GROUP BY 1, 2, 3, 4

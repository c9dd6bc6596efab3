-- uses: main_captures
SELECT origin_site, capture_method, list_sort(list_distinct(list(origin_site_raw))) AS raw_labels,
    count(*) AS capture_count, count(DISTINCT external_job_id) AS posting_count
FROM main_captures GROUP BY ALL

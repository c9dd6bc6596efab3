-- uses: cross_source_matches
SELECT date_trunc('month', scraped_date)::DATE AS month_start, job_category,
    count(*) FILTER (source_platform = 'portal') AS portal_count, count(network_job_id) AS network_count,
    count(portal_job_id) AS covered_count, covered_count / nullif(network_count, 0) AS coverage,
    count(DISTINCT folded_employer) FILTER (
        folded_employer NOT IN (SELECT folded_employer FROM main_postings WHERE folded_employer IS NOT NULL)
    ) AS missing_employers
FROM relevant_winners LEFT JOIN cross_source_matches ON source_platform = 'network' AND external_job_id = network_job_id
WHERE scraped_date IS NOT NULL GROUP BY 1, 2

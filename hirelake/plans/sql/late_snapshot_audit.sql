-- uses: main_captures
WITH newest AS (
    SELECT * FROM main_captures
    QUALIFY row_number() OVER (PARTITION BY external_job_id ORDER BY scraped_date DESC NULLS LAST, precedence) = 1
)
SELECT external_job_id, w.scraped_date AS winning_scraped_date, n.scraped_date AS newest_scraped_date,
    (n.scraped_date - w.scraped_date)::INT AS days_behind,
    [w.title, w.employer, w.description, w.location] IS DISTINCT FROM [n.title, n.employer, n.description, n.location]
        AS content_differs,
    n.is_kept AND NOT w.is_kept AS hidden_from_silver
FROM main_captures w JOIN newest n USING (external_job_id) WHERE w.precedence = 1 AND w.scraped_date < n.scraped_date

-- uses: term_mentions
WITH mentions AS (
    SELECT *, count(*) OVER (PARTITION BY canonical_term) AS n, count(DISTINCT external_job_id) OVER () AS total
    FROM term_mentions
)
SELECT a.canonical_term AS term_a, b.canonical_term AS term_b, count(*) AS pair_count, a.n AS count_a, b.n AS count_b,
    pair_count * a.total / (a.n * b.n) AS lift, pair_count / (a.n + b.n - pair_count) AS jaccard
FROM mentions a JOIN mentions b ON a.external_job_id = b.external_job_id AND a.canonical_term < b.canonical_term
GROUP BY a.canonical_term, b.canonical_term, a.n, b.n, a.total

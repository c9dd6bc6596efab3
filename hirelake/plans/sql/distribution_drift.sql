-- uses: clean_postings
WITH cells AS (
    SELECT column_name, date_trunc('month', scraped_date)::DATE AS month_start, value
    FROM clean_postings UNPIVOT INCLUDE NULLS (value FOR column_name IN (job_category, language_guess, origin_site))
    WHERE scraped_date IS NOT NULL
), counts AS (
    SELECT column_name, month_start, value, count(*) FILTER (is_current) AS a, count(*) FILTER (NOT is_current) AS b
    FROM (
        SELECT *, true AS is_current FROM cells
        UNION ALL SELECT column_name, (month_start + INTERVAL 1 MONTH)::DATE, value, false FROM cells
    ) GROUP BY ALL
), shares AS (
    SELECT *, (a + 0.5) / sum(a + 0.5) OVER month AS p, (b + 0.5) / sum(b + 0.5) OVER month AS q
    FROM counts WINDOW month AS (PARTITION BY column_name, month_start)
)
SELECT column_name, month_start, sum(a)::BIGINT AS posting_count, count(*) AS value_count,
    sum((p - q) * ln(p / q)) AS stability_index
FROM shares GROUP BY ALL HAVING sum(a) > 0 AND sum(b) > 0

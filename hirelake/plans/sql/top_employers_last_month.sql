-- uses: clean_postings
SELECT employer, count(*) AS n FROM clean_postings WHERE posted_date BETWEEN '2026-07-01' AND '2026-07-31'
GROUP BY ALL ORDER BY n DESC, employer NULLS LAST LIMIT 10

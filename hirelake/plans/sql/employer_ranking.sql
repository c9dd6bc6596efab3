-- uses: clean_postings
SELECT employer, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, employer NULLS LAST) AS position
FROM clean_postings WHERE posted_date BETWEEN '2026-08-01' AND '2026-08-31' GROUP BY employer

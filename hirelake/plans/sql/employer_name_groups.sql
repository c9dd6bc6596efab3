-- uses: main_postings
WITH RECURSIVE names AS (
    SELECT employer, regexp_replace(coalesce(folded_employer, ''), ' (a/s|aps|ab|ltd)$', '') AS base,
        count(*) AS posting_count
    FROM main_postings WHERE employer IS NOT NULL GROUP BY ALL
), deletions AS (
    SELECT employer, i, base[:i - 1] || base[i + 1:] AS rest
    FROM (SELECT *, unnest(generate_series(1, length(base))) AS i FROM names WHERE length(base) >= 10)
), links AS (
    SELECT a.employer AS a, b.employer AS b FROM names a JOIN names b USING (base)
    UNION SELECT a.employer, b.employer FROM deletions a JOIN deletions b USING (i, rest)
    UNION SELECT unnest([a.employer, b.employer]), unnest([b.employer, a.employer])
    FROM deletions a JOIN names b ON a.rest = b.base AND length(b.base) >= 10
), reach AS (
    SELECT employer, employer AS member FROM names UNION SELECT employer, b FROM reach JOIN links ON member = a
)
SELECT n.employer, n.posting_count, first(m.employer ORDER BY m.posting_count DESC, m.employer) AS canonical_employer,
    sum(m.posting_count)::BIGINT AS group_postings
FROM names n JOIN reach USING (employer) JOIN names m ON m.employer = member GROUP BY ALL

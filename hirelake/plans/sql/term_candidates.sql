-- uses: clean_postings
WITH postings AS (
    SELECT description, posted_date >= '2026-06-01' AS is_recent,
        count(*) FILTER (is_recent) OVER () AS r, count(*) FILTER (NOT is_recent) OVER () AS e
    FROM clean_postings WHERE description IS NOT NULL AND posted_date <= '2026-08-31'
), words AS (
    SELECT word, r, e, count(*) FILTER (is_recent) AS recent_count, count(*) FILTER (NOT is_recent) AS earlier_count
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+'))) AS word FROM postings)
    WHERE regexp_matches(word, '^\p{L}..') GROUP BY ALL
)
SELECT word, recent_count, earlier_count, ((recent_count + 1) / (r + 1)) / ((earlier_count + 1) / (e + 1)) AS growth
FROM words ANTI JOIN technology_terms ON regexp_matches(regexp_replace(word, '[^\x00-\x7F]', '_', 'g'), match_pattern)
WHERE recent_count >= 5 AND (recent_count + 1) * (e + 1) >= 2 * (earlier_count + 1) * (r + 1)

-- uses: evaluation_feed
WITH texts AS (
    SELECT *, regexp_extract_all(lower(concat(title, ' ', description)), '[\p{L}\p{Nd}]+') AS words,
        len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS postings
    FROM evaluation_feed
), occurrences AS (
    SELECT external_job_id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT external_job_id, unnest(words) AS word FROM texts) GROUP BY external_job_id, word
), searches AS (
    SELECT search_text, unnest(split(lower(search_text), ' ')) AS word
    FROM unnest(['Floewright streaming feeds', 'churn forecasts with Python', 'Høreapparater fjernvarme']) s(search_text)
), scores AS (
    SELECT search_text, external_job_id, title, employer,
        sum(ln(1 + (postings - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM searches JOIN occurrences USING (word) JOIN texts USING (external_job_id) GROUP BY ALL
)
SELECT search_text, row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, external_job_id)::INT AS position,
    external_job_id, title, employer, score
FROM scores QUALIFY position <= 20

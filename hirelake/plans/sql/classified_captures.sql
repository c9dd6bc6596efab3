-- Every capture with what the rules say about it. Among a posting's captures, the least precedence wins.
-- DuckDB's \b knows only ASCII, so the letters and digits of other scripts are first replaced by underscores.
-- uses: canonical_captures
SELECT * EXCLUDE (plain_title),
    CASE
        WHEN regexp_matches(plain_title, '\b(data\s*(&|and)?\s*analytics|data|analytics) engineer\b') THEN 'data_engineer'
        WHEN regexp_matches(plain_title, '\b(ai|ml|machine learning)\s*engineer\b') THEN 'ai_engineer'
        WHEN regexp_matches(plain_title, '\bdata scientist\b|data science') THEN 'data_scientist'
        WHEN regexp_matches(plain_title, 'business intelligence|\bbi\b') THEN 'business_intelligence'
        WHEN regexp_matches(plain_title, '\bdata analyst\b') THEN 'data_analyst'
        ELSE 'other'
    END AS job_category,
    job_category <> 'other' OR coalesce(
        regexp_matches(plain_title, '\bdata\b')
        AND NOT regexp_matches(plain_title, '\b(product|project|program)\s+manager\b'), false
    ) AS is_kept,
    origin_site_raw.regexp_replace('\s*\([^)]*\)', '', 'g').regexp_replace('^www\.', '').lower() AS origin_site,
    regexp_extract_all(origin_site_raw, '\(([^)]+)\)', 1)[1] AS capture_method,
    coalesce(len(regexp_extract_all(description, '[æøÆØ]')), 0) AS markers,
    if(markers >= 10, 'danish', 'english') AS language_guess,
    coalesce(nullif(trim(lower(seniority_raw), ' '), ''), 'unknown') AS seniority,
    regexp_replace(lower(title || ' ' || description), '[^\x00-\x7F\P{L}]|[^\x00-\x7F\P{Nd}]', '_', 'g') AS search_text,
    nullif(trim(regexp_replace(lower(title), '[[:space:]]+', ' ', 'g'), ' '), '') AS folded_title,
    nullif(trim(regexp_replace(lower(employer), '[[:space:]]+', ' ', 'g'), ' '), '') AS folded_employer,
    nullif(trim(regexp_replace(lower(location), '[[:space:]]+', ' ', 'g'), ' '), '') AS folded_location,
    row_number() OVER (
        PARTITION BY source_platform, external_job_id
        ORDER BY _ingested_at DESC, length(description) DESC NULLS LAST, source_file DESC,
            title, employer, description, url, location, seniority_raw, origin_site_raw, posted_date
    ) AS precedence
FROM (
    SELECT *, regexp_replace(lower(title), '[^\x00-\x7F\P{L}]|[^\x00-\x7F\P{Nd}]', '_', 'g') AS plain_title
    FROM canonical_captures
)

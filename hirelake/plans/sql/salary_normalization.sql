-- uses: salary_postings
WITH parsed AS (
    SELECT external_job_id, coalesce(posted_date, scraped_date) AS day,
        list_distinct([
            sign.replace('$', 'USD').replace('€', 'EUR').replace('£', 'GBP')
            FOR sign IN regexp_extract_all(salary_range_raw, 'DKK|USD|EUR|NOK|SEK|GBP|\$|€|£')
        ]) AS currencies,
        if(len(currencies) = 1, currencies[1], NULL) AS currency,
        [
            replace(translate(
                regexp_replace(rtrim(regexp_extract(amount, '[\d.,]+'), '.,'), '[.,](\d\d?)$', '#\1'), '.,', ''
            ), '#', '.')::DOUBLE * if(amount ILIKE '%k', 1000, 1)
            FOR amount IN regexp_extract_all(salary_range_raw, '\d[\d.,]*\s?[Kk]?')
        ] AS amounts
    FROM salary_postings
), rated AS (
    SELECT external_job_id, currency, list_min(amounts) AS low_amount, list_max(amounts) AS high_amount,
        if(currency = 'DKK', 1, (
            SELECT arg_max(dkk_per_unit, rate_date) FROM exchange_rates r
            WHERE r.currency = parsed.currency AND rate_date <= day AND dkk_per_unit > 0 AND isfinite(dkk_per_unit)
        )) AS dkk_per_unit
    FROM parsed
)
SELECT *, low_amount * dkk_per_unit AS low_dkk, high_amount * dkk_per_unit AS high_dkk FROM rated

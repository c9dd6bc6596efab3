"""Tests for column-level rules against hand-computed expected values."""

import random
import re
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirelake.functions import dates, language, origins, salary, text, titles


@pytest.fixture
def check(spark):
    def check_cases(rule, cases):
        df = spark.createDataFrame(
            pa.table({"value": pa.array(list(cases), pa.string())})
        )
        assert dict(df.select("value", rule(col("value"))).collect()) == cases

    return check_cases


def test_titles_map_to_first_matching_category_or_irrelevant(check):
    cases = {
        "Senior Data Engineer": "data_engineer",
        "Data & Analytics Engineer": "data_engineer",
        "DataAnalytics Engineer": "data_engineer",
        "ANALYTICS ENGINEER": "data_engineer",
        "Data Scientist / Data Engineer": "data_engineer",
        "AI/ML Engineer": "ai_engineer",
        "Machine Learning\tEngineer": "ai_engineer",
        "Lead Data Scientist": "data_scientist",
        "Product Manager, Data Science": "data_scientist",
        "Business Intelligence Developer": "business_intelligence",
        "BI Data Analyst": "business_intelligence",
        "Junior Data Analyst 🚀": "data_analyst",
        "Data Engineering Lead": "other",
        "Data  Engineer": "other",
        "Data\N{NO-BREAK SPACE}Analyst": "other",
        "Programme Manager, Data": "other",
        "Data Project  Manager": "irrelevant",
        "Database Administrator": "irrelevant",
        "Dataøkonom": "irrelevant",
        "Øbi Chef": "irrelevant",
        "big_data lead": "irrelevant",
        "": "irrelevant",
        None: "irrelevant",
    }
    check(titles.rule_result, cases)


def test_origin_site_strips_parentheticals_and_lowercase_www_prefix(check):
    cases = {
        "www.Board.example (Crawler)": "board.example",
        "WWW.Board.example": "www.board.example",
        "www.www.a": "www.a",
        "a () (B)\t(C) ": "a ",
        "(x)www.a": "a",
        "a (open": "a (open",
        "": "",
        None: None,
    }
    check(origins.origin_site, cases)


def test_capture_method_is_first_non_empty_parenthetical(check):
    check(
        origins.capture_method,
        {
            "a () (Direct) (B)": "Direct",
            "a ((b)": "(b",
            "a": None,
            "a (": None,
            None: None,
        },
    )


def test_page_address_strips_query_fragment_and_trailing_slashes(check):
    check(
        origins.page_address,
        {"a/b//?x#y": "a/b", "a#b?c": "a", "A": "A", "/?x": None, "": None, None: None},
    )


def test_posted_date_accepts_only_one_format(check):
    valid = {
        "27 August 2026": date(2026, 8, 27),
        "03 may 2020": date(2020, 5, 3),
        "1 MAY 0999": date(999, 5, 1),
    }
    invalid = [
        "3 Mar 2020",
        "3 maj 2020",
        "31 April 2020",
        " 3 May 2020",
        "3 May 2020\n",
        "003 May 2020",
        "3 May 20",
        None,
    ]
    check(dates.parse_posted_date, valid | dict.fromkeys(invalid))


def test_capture_date_is_first_date_in_path(check):
    valid = {
        "/a/scan_2026-08-20.json": date(2026, 8, 20),
        "/2025-01-01/2026-08-20.json": date(2025, 1, 1),
    }
    invalid = [
        "/a/latest.json",
        "/a/2026-02-30_2026-03-01.json",
        "/a/0000-01-01_2026-03-01.json",
        "٢٠٢٦-٠١-٠١",
        None,
    ]
    check(dates.date_in_path, valid | dict.fromkeys(invalid))


def test_shift_month_crosses_year_boundaries():
    assert dates.shift_month(date(2026, 1, 15), -1) == date(2025, 12, 1)
    assert dates.shift_month(date(2026, 3, 31), 10) == date(2027, 1, 1)


def test_danish_detection_requires_ten_marker_letters(check):
    cases = {
        "æøÆØ æøÆØ æ": "english",
        "æøÆØ\næøÆØ æø": "danish",
        "å" * 20: "english",
        "": "english",
        None: "english",
    }
    check(language.guess_language, cases)


def test_salary_range_returns_untrimmed_match_of_first_matching_pattern(check):
    cases = {
        "DKK 700,000 - DKK 900,000": "DKK 700,000 - DKK 900,000",
        "DKK512.000,00---640.000,00": "DKK512.000,00---640.000,00",
        "from 500,000 to 600,900 SEK": "500,000 to 600,900 SEK",
        "3100 EUR to 4200 EUR": "3100 EUR to 4200 EUR",
        "$90k–$120K plus bonus": "$90k–$120K",
        "Turnover EUR 2-3 billion": "EUR 2-3 ",
        "GBP 40,000 to 50,000.": "GBP 40,000 to 50,000.",
        "100-200 SEK or USD 10-20": "USD 10-20",
        "x" * 40_000 + " €1—2": "€1—2",
        "Revenue of DKK 4 billion": None,
        "dkk 500-600 or 40.000-45.000 kr.": None,
        "1" * 200_000 + " and DKK": None,
        None: None,
    }
    check(salary.salary_range, cases)


def test_salary_range_matches_reference_regexes(check):
    currency = r"(DKK|EUR|\$|€)"
    amount = r"\d[\d.,]*\s?[Kk]?"
    separator = r"\s*(-{1,3}|–|—|to)\s*"
    patterns = [
        rf"{currency}\s?{amount}{separator}{currency}?\s?{amount}",
        rf"{amount}{separator}{amount}\s?{currency}",
        rf"{amount}\s?{currency}{separator}{amount}\s?{currency}",
    ]
    rng = random.Random(1)
    tokens = [
        "1",
        "20",
        "3",
        "5",
        ".",
        ",",
        " ",
        "k",
        "-",
        "-",
        "to",
        "DKK",
        "EUR",
        "$",
        "€",
    ]
    samples = ["".join(rng.choices(tokens, k=25)) for _ in range(2000)]
    expected = {
        sample: next(
            (match[0] for pattern in patterns if (match := re.search(pattern, sample))),
            None,
        )
        for sample in samples
    }
    check(salary.salary_range, expected)


def test_range_amounts_distinguishes_decimal_and_thousands_separators(check):
    cases = {
        "DKK512.000,00---640.000,5": [512_000.0, 640_000.5],
        "$1.5k–$120 K": [1_500.0, 120_000.0],
        "GBP 1,234,567 to 50.000.,": [1_234_567.0, 50_000.0],
        "9-8 DKK": [9.0, 8.0],
    }
    check(salary.range_amounts, cases)


def test_range_currency_requires_a_single_currency(check):
    check(
        salary.range_currency,
        {"$1-USD 2": "USD", "1 £ - 2 GBP": "GBP", "€1-2": "EUR", "1 NOK - 2 SEK": None},
    )


def test_employer_base_strips_one_legal_suffix(check):
    check(
        text.employer_base,
        {
            " Acme \t A/S ": "acme",
            "Acme ApS AB": "acme aps",
            "Kebab": "kebab",
            None: None,
        },
    )


def test_keys_and_digests_preserve_field_boundaries(spark):
    pairs = spark.createDataFrame(
        [("ab", "c"), ("a", "bc"), ("", "x"), (None, "x")], "a string, b string"
    )
    actual = pairs.select(
        text.normalized_key(pairs.a, pairs.b), F.hex(text.fingerprint(pairs.a, pairs.b))
    ).collect()
    keys, digests = zip(*actual, strict=True)
    assert keys[0] != keys[1] and keys[2:] == (None, None)
    assert len(set(digests)) == 4

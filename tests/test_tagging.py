import random
import re

import pytest
from pyspark.sql.functions import col

from hirelake.functions.patterns import split_alternatives
from hirelake.operators.tagging import InvalidPatternError, with_matching_terms
from hirelake.plans.marts import TAGS, build_technologies
from hirelake.plans.silver import build_silver
from hirelake.sources.dictionary import check_lines, read_lines
from hirelake.sources.starter_terms import STARTER_TERMS, starter_terms
from tests.comparing import rows
from tests.datasets import make_capture, captures, terms


def collect_tags(dictionary, texts, **options):
    df = dictionary.sparkSession.createDataFrame(
        [(text,) for text in texts], "text string"
    )
    return dict(
        with_matching_terms(df, col("text"), dictionary, "tags", **options).collect()
    )


@pytest.mark.parametrize(
    ("pattern", "parts"),
    [
        (r"a|b(c|d)|", ["a", "b(c|d)", ""]),
        (r"a[|]b|c\|d", ["a[|]b", r"c\|d"]),
        (r"(?i)a|b", ["(?i)a|b"]),
        (r"(a)|b\1", [r"(a)|b\1"]),
    ],
)
def test_alternatives_are_split_only_when_safe(pattern, parts):
    assert split_alternatives(pattern) == parts


@pytest.mark.parametrize("terms_per_pass", [1000, 70])
def test_tagging_matches_re_search_on_random_patterns(spark, terms_per_pass):
    rng = random.Random(2)
    name_tokens = [
        "a",
        "b",
        "ab",
        "1",
        "_",
        "a?",
        "(ab)?",
        " ",
        "-?",
        r"\s?",
        r"[\s-]",
        r"\.",
        r"\+",
    ]
    regex_tokens = [
        *name_tokens,
        "ø",
        r"\b",
        r"\b",
        "b{2}",
        "a??",
        "[ab]",
        r"(a|b\b)",
        "(ø)?",
        "(?!a)",
    ]

    def generate_alternative():
        name = "".join(rng.choices(name_tokens, k=rng.randint(1, 3)))
        return rng.choice(
            [rf"\b{name}\b", "".join(rng.choices(regex_tokens, k=rng.randint(2, 5)))]
        )

    patterns = {
        f"t{i}": "|".join(generate_alternative() for _ in range(rng.randint(1, 2)))
        for i in range(150)
    }
    texts = [
        "".join(rng.choices("aaabbø1_  -.+🚀\N{GOTHIC LETTER AHSA}", k=7))
        for _ in range(500)
    ]
    expected = {
        text: sorted(
            term for term, pattern in patterns.items() if re.search(pattern, text)
        )
        for text in texts
    }
    assert (
        collect_tags(terms(spark, **patterns), texts, terms_per_pass=terms_per_pass)
        == expected
    )


def test_advanced_regex_syntax_is_supported(spark):
    dictionary = terms(
        spark,
        flagged="(?i)SQL",
        quoted=r"\Qc++|\E",
        doubled=r"(o)\1",
        greek=r"\p{IsGreek}",
    )
    expected = {
        "sql": ["flagged"],
        "c++|": ["quoted"],
        "c++": [],
        "tool λ": ["doubled", "greek"],
        None: [],
    }
    assert collect_tags(dictionary, expected) == expected


def test_invalid_pattern_raises_error(spark):
    with pytest.raises(InvalidPatternError, match="broken"):
        collect_tags(terms(spark, fine="a", broken="(a"), ["a"])


def test_starter_terms_match_whole_words_but_not_substrings(spark):
    spellings = {
        term: "scikit-learn" if term == "scikit_learn" else term.replace("_", " ")
        for term in STARTER_TERMS
    }
    tags = collect_tags(
        starter_terms(spark),
        [text for name in spellings.values() for text in (f"use {name}.", f"x{name}x")],
    )
    assert all(
        term in tags[f"use {name}."] and term not in tags[f"x{name}x"]
        for term, name in spellings.items()
    )


def test_mart_includes_overlapping_terms_and_excludes_null_descriptions(spark):
    bronze = captures(
        spark,
        make_capture("overlap", description="Looker Studio, docker-compose and LOOKER"),
        make_capture(
            "alias", title="Power BI Developer", description="x " * 20_000 + "PySpark"
        ),
        make_capture("near", description="PostgreSQL, a data lakehouse, ci-cd"),
        make_capture("bare", title="Power BI Developer", description=None),
    )
    mart = build_technologies(build_silver(bronze), starter_terms(spark))
    assert rows(mart, "external_job_id", TAGS, "technology_mention_count") == [
        ("alias", ["power_bi", "spark"], 2),
        ("overlap", ["docker", "docker_compose", "looker", "looker_studio"], 4),
    ]


def test_dictionary_validation_reports_first_error_per_line(spark, tmp_path):
    lines = [
        "canonical_term,match_pattern",
        r'a,"\d{1,2}""x"',
        "",
        "b,(",
        "b,y",
        " c ,(",
        ",x",
        "d,",
        'e,"x',
        "f,x,y",
    ]
    path = tmp_path / "terms.csv"
    path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    assert rows(check_lines(read_lines(spark, str(path)))) == [
        (2, "a", r'\d{1,2}"x', "ok"),
        (4, "b", "(", "duplicate_term"),
        (5, "b", "y", "duplicate_term"),
        (6, " c ", "(", "invalid_pattern"),
        (7, None, "x", "missing_term"),
        (8, "d", None, "missing_pattern"),
        (9, None, None, "malformed"),
        (10, None, None, "malformed"),
    ]

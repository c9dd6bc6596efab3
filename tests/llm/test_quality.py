import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from hirelake.llm.corpus import WORD_PATTERN, read_corpus
from hirelake.llm.quality import (
    COMMON_WORDS,
    QualityThresholds,
    assess_quality,
    document_quality,
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_distance,
)
from tests.comparing import rows
from tests.llm.texts import by_id, documents, generate_prose, with_clashing_columns

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return [
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def distance(p, q):
    terms = [
        prob * math.log2(2 * prob / (a + b))
        for a, b in zip(p, q, strict=True)
        for prob in (a, b)
        if prob
    ]
    return math.sqrt(abs(sum(terms)) / 2)


@pytest.fixture(scope="module")
def references(spark):
    english_df, german_df = (
        documents(spark, [generate_prose(300, seed, lang) for seed in range(30)], lang)
        for lang in ("en", "de")
    )
    return fit_language_profiles(english_df.union(german_df))


def test_counts_match_python_implementation_on_edge_cases(spark, references):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "a b",
        "a a a",
        "a a a a",
        "a b c x A b c",
        "a b c d a b c d e",
        "x\n\nx\n \n \nx\r\n",
    ]
    texts += [
        "a b c\x0bd\x0ce 😀 <#>",
        "ab c d a bc d",
        "\x1c \x00",
        generate_prose(40_000, 1),
        "la " * 5000,
    ]
    actual = by_id(assess_quality(documents(spark, texts), references))
    assert [
        [actual[doc_id][column] for column in BASE_COLUMNS]
        for doc_id in range(len(texts))
    ] == list(map(base_counts, texts))
    assert (actual[0]["kept"], actual[0]["word_distance"]) == (False, None)


@pytest.mark.parametrize(
    ("p", "q", "expected"),
    [
        ([1.0, 0.0], [0.0, 1.0], 1),
        ([0.3, 0.7], [0.3, 0.7], 0),
        ([1.0, 0.0], [0.5, 0.5], 0.55792),
    ],
)
def test_jensen_shannon_distance_matches_known_values(spark, p, q, expected):
    (actual,) = spark.range(1).select(jensen_shannon_distance(lit(p), lit(q))).first()
    assert actual == pytest.approx(expected, abs=1e-5)


def test_uses_nearest_language_profile_regardless_of_label(spark, references):
    text = generate_prose(400, 99, "de")
    actual = by_id(assess_quality(documents(spark, [text], None), references))[0]
    words = text.lower().split()
    word_shares = [words.count(word) / len(words) for word in COMMON_WORDS["de"]]
    assert (actual["language"], actual["kept"]) == ("de", True)
    assert actual["word_distance"] == pytest.approx(
        distance([*word_shares, 1 - sum(word_shares)], references[0].word_shares)
    )


def test_rejects_low_quality_text_that_passes_base_rules(spark, references):
    # Synthetic prose, deliberately degraded for this test.
    words = generate_prose(400, 7).split()
    keyword_text = " ".join(
        word for word in words if word.lower() not in COMMON_WORDS["en"]
    )
    numeric_text = " ".join(f"{word} {i * 7919}" for i, word in enumerate(words))
    actual = by_id(
        assess_quality(
            documents(
                spark,
                [
                    " ".join(words).upper(),
                    "$$$ ".join(words),
                    keyword_text,
                    numeric_text,
                ],
            ),
            references,
        )
    )
    assert [(row["base_failed"], row["kept"]) for row in actual.values()] == [
        (False, False)
    ] * 4


def test_histogram_check_is_skipped_below_min_sample_size(spark, references):
    docs = documents(spark, ["THE SHOUTING IS SHORT"])
    assert rows(
        assess_quality(docs, references, QualityThresholds(min_words=1)), "kept"
    ) == [(True,)]
    assert rows(
        assess_quality(
            docs, references, QualityThresholds(min_words=1, character_guard=5)
        ),
        "kept",
    ) == [(False,)]


def test_duplicates_do_not_affect_language_profiles(spark):
    texts = [generate_prose(200, seed) for seed in range(5)]
    assert fit_language_profiles(
        documents(spark, texts + texts[:1] * 50)
    ) == fit_language_profiles(documents(spark, texts))


def test_falls_back_to_base_rules_without_profiles(spark):
    docs = documents(spark, [generate_prose(100, 1).upper(), "short"], "xx")
    assert (
        fit_language_profiles(docs) == fit_language_profiles(documents(spark, [])) == []
    )
    assert rows(assess_quality(docs, []), "doc_id", "kept") == [(0, True), (1, False)]
    assert assess_quality(documents(spark, []), []).count() == 0


def test_language_without_profile_falls_back_to_base_rules(spark, references):
    # Simulate another language with synthetic prose that contains none of the common words.
    common_words = {word for words in COMMON_WORDS.values() for word in words}
    text = " ".join(
        word
        for word in generate_prose(400, 8).split()
        if word.lower().strip(",.") not in common_words
    )
    labels = ["fi", "fr", "en", "EN-gb", None, " ", "und"]
    input_rows = [(doc_id, text, label) for doc_id, label in enumerate(labels)] + [
        (7, "too short", "fi"),
        (8, "la " * 99, "fi"),
    ]
    docs = spark.createDataFrame(input_rows, "doc_id long, text string, lang string")
    assert rows(assess_quality(docs, references).where("kept"), "doc_id") == [
        (0,),
        (1,),
    ]
    assert rows(drop_low_quality(docs, references)) == input_rows[:2]
    assert rows(drop_low_quality(docs.drop("lang"), references)) == []


def test_filter_leaves_retained_rows_unchanged(spark, references):
    valid_text = generate_prose(200, 3)
    docs = documents(
        spark, [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]
    )
    docs = with_clashing_columns(docs, "words", "kept", "doc", "report")
    assert rows(drop_low_quality(docs, references)) == rows(
        docs.where("text IS NOT NULL")
    )


def test_quality_report_matches_labels_and_uses_no_python_udfs(spark, sample_data):
    report_df = document_quality(spark, sample_data)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = by_id(report_df)
    labels = by_id(read_corpus(spark, sample_data, "labels"))
    for doc_id, doc in by_id(read_corpus(spark, sample_data)).items():
        assert [actual[doc_id][column] for column in BASE_COLUMNS] == base_counts(
            doc["text"]
        )
    confusion_matrix = Counter(
        (row["quality"], actual[doc_id]["kept"])
        for doc_id, row in labels.items()
        if not actual[doc_id]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

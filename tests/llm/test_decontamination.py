import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm.corpus import read_corpus
from hirelake.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from hirelake.llm.suffix_arrays import build_suffix_array
from tests.comparing import rows
from tests.llm.texts import (
    by_id,
    documents,
    lower_words,
    generate_prose,
    table,
    with_clashing_columns,
)


def words(text):
    return lower_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_overlaps(texts, items, ngram_size):
    """Yield each text's word count, matched word count and matched item IDs using exhaustive n-gram lookup."""
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(
            max(len(item_words) - ngram_size + 1, 1) if item_words else 0
        ):
            ngram_index.setdefault(
                tuple(item_words[start : start + ngram_size]), set()
            ).add(str(item_id))
    lengths = set(map(len, ngram_index))
    for text in texts:
        doc_words = words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(
                    tuple(doc_words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield len(doc_words), len(matched_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted_lexicographically(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(2)
    make_text = lambda size: "".join(
        rng.choice(["a", "B", "é", "É", "7"]) + rng.choice(" -_.\n")
        for _ in range(size)
    )
    items = [
        *((item_id, make_text(rng.choice([3, 4, 5, 9, 20]))) for item_id in range(12)),
        (12, None),
        (13, "?!"),
        (3, "a " * 9),
    ]
    texts = [
        None,
        "",
        "...",
        "a " * 3000,
        items[0][1],
        *(make_text(rng.randint(1, 300)) for _ in range(60)),
    ]
    report_df = find_contamination(
        documents(spark, texts),
        table(spark, "benchmark", items),
        5,
        block_bytes=block_bytes,
    )
    actual = [
        row[1:] for row in rows(report_df, "doc_id", "n_words", "n_hit", "item_ids")
    ]
    assert actual == list(brute_force_overlaps(texts, items, 5))


def test_matches_report_offsets_and_respect_document_boundaries(spark):
    item_words = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(["x", "y", *item_words[4:24], "z"]),
        " ".join(item_words[:10]),
        " ".join(item_words[10:20]),
    ]
    docs_df = documents(spark, texts).coalesce(1)
    benchmark_df = table(
        spark,
        "benchmark",
        [
            (7, " ".join(item_words)),
            (8, "q z q"),
            (9, "none of these"),
            (None, "w0 w1"),
        ],
    )
    assert rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "longest_match", "item_ids"
    ) == [
        (0, 20, ["7"]),
        (1, 2, [""]),
        (2, 0, []),
    ]
    assert by_id(find_contamination(docs_df, benchmark_df))[0]["spans"] == [
        {"start": 2, "end": 22}
    ]
    assert rows(find_longest_matches(docs_df, benchmark_df)) == [
        ("", 0, 2, 1, 0),
        ("7", 4, 20, 0, 2),
        ("8", 1, 1, 0, 22),
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = " ".join(f"w{i}" for i in range(13))
    docs = [
        (1, f"{generate_prose(247, 1)} {item_text}"),
        (2, f"{generate_prose(248, 1)} {item_text}"),
        (3, None),
        (3, None),
        (None, "no id"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, docs + docs[:1]), "contaminated", "n_words"
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, "benchmark", [(0, item_text), (0, item_text)])
    )
    assert rows(clean_df) == rows(docs_df.filter("doc_id > 1 OR doc_id IS NULL"))


def test_checks_rows_with_null_or_duplicate_ids_independently(spark):
    item_text = " ".join(f"w{i}" for i in range(13))
    clean_text = generate_prose(400, 1)
    docs_df = documents(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (1, clean_text),
            (None, f"so {item_text}"),
            (None, clean_text),
            (None, None),
        ],
    )
    benchmark_df = table(spark, "benchmark", [(0, item_text)])
    assert rows(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "n_words",
        "n_hit",
        "contaminated",
    ) == [
        (1, 13, 13, True),
        (1, 400, 0, False),
        (None, 0, 0, False),
        (None, 14, 13, True),
        (None, 400, 0, False),
    ]
    assert rows(drop_contaminated(docs_df, benchmark_df), "doc_id", "text") == [
        (1, clean_text),
        (None, clean_text),
        (None, None),
    ]


def test_empty_tables_produce_no_matches(spark):
    actual = rows(
        find_contamination(documents(spark, ["a b"]), table(spark, "benchmark", [])),
        "n_words",
        "n_hit",
    )
    assert actual == [(2, 0)]
    assert (
        find_contamination(
            documents(spark, []), table(spark, "benchmark", [(1, "a")])
        ).count()
        == 0
    )


def test_sample_corpus_report_matches_brute_force(spark, sample_data):
    docs = rows(read_corpus(spark, sample_data), "doc_id", "text")
    items = rows(read_corpus(spark, sample_data, "benchmark"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            0 < n_words <= 20 * n_hit,
        )
        for (doc_id, _), (n_words, n_hit, item_ids) in zip(
            docs, brute_force_overlaps((text for _, text in docs), items, 13)
        )
    ]
    assert rows(benchmark_overlap(spark, sample_data).drop("longest_match")) == expected
    assert any(row[-1] for row in expected)

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import pyarrow.parquet as pq
import pytest

from hirelake.llm.corpus import select_texts_with_id, read_corpus
from hirelake.llm.repeats import (
    cut_repeats,
    drop_repeats,
    extend_matches,
    repeated_passages,
)
from hirelake.llm.suffix_index import SuffixIndex, build_sparse_suffix_arrays
from tests.comparing import rows, values
from tests.llm.texts import by_id, documents, generate_prose, with_clashing_columns


def brute_force_remove_repeats(texts, min_bytes):
    """Yield each text's repeated spans and remaining bytes by counting all substrings of length `min_bytes`."""
    encoded = [(text or "").encode() for text in texts]
    hashes_per_doc = [
        [
            hash(data[start : start + min_bytes])
            for start in range(len(data) - min_bytes + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_per_doc for window_hash in hashes)
    for data, hashes in zip(encoded, hashes_per_doc):
        keep_mask = bytearray([1]) * len(data)
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
        yield [match.span() for match in re.finditer(b"\0+", keep_mask)], bytes(
            compress(data, keep_mask)
        )


def brute_force_passages(texts):
    """Yield each text's repeated byte count and passage count by counting all 250-byte and 51-word windows."""
    encoded = [(text or "").encode() for text in texts]
    word_spans_per_doc = [
        [word.span() for word in re.finditer(rb"\S+", data)] for data in encoded
    ]
    windows_per_doc = [
        [(first[0], last[1]) for first, last in zip(word_spans, word_spans[50:])]
        for word_spans in word_spans_per_doc
    ]
    counts = Counter(
        data[start:end]
        for data, windows in zip(encoded, windows_per_doc)
        for start, end in windows
    )
    for data, windows, (spans, _) in zip(
        encoded, windows_per_doc, brute_force_remove_repeats(texts, 250)
    ):
        keep_mask = bytearray([1]) * len(data)
        for start, end in spans + [
            (start, end) for start, end in windows if counts[data[start:end]] > 1
        ]:
            keep_mask[start:end] = bytes(end - start)
        yield keep_mask.count(0), len(re.findall(b"\0+", keep_mask))


def assert_matches_brute_force(spark, texts, min_bytes, batches):
    actual = by_id(cut_repeats(documents(spark, texts), min_bytes, batches))
    for doc_id, (spans, remaining) in enumerate(
        brute_force_remove_repeats(texts, min_bytes)
    ):
        assert (
            [(span["start"], span["end"]) for span in actual[doc_id]["spans"]],
            actual[doc_id]["kept"],
        ) == (spans, remaining)


@pytest.mark.parametrize(("batches", "rows_per_stretch"), [(1, 10_000), (3, 7)])
def test_removed_spans_match_brute_force(spark, settings, batches, rows_per_stretch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_stretch})
    rng = random.Random(3)
    source = generate_prose(150, 0)
    sample_excerpt = lambda: source[
        (start := rng.randrange(600)) : start + rng.randint(60, 260)
    ]
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 100,
        "y" * 101,
        "ab" * 40_000,
        "ø😀 " * 90,
        generate_prose(12_000, 1) + source,
    ]
    texts += [
        generate_prose(rng.randint(0, 30), seed)
        + sample_excerpt()
        + generate_prose(9, 500 + seed)
        + sample_excerpt()
        for seed in range(2, 60)
    ]
    assert_matches_brute_force(spark, texts, 100, batches)


def test_two_letter_alphabet_with_many_near_matches_agrees_with_brute_force(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng = random.Random(4)
    assert_matches_brute_force(
        spark,
        ["".join(rng.choices("ab", k=rng.randint(5, 200))) for _ in range(80)],
        16,
        2,
    )


def test_min_match_length_is_inclusive_and_matches_do_not_cross_document_boundaries(
    spark,
):
    rng = random.Random(6)
    a, b, c = ("".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 400))
    texts = [f"1{a}2", f"3{a}4", f"5{b}6", f"7{b}8", c[:200], c[200:], c]
    result_df = cut_repeats(documents(spark, texts).coalesce(1), batches=1)
    assert [
        remaining.decode() for _, remaining in rows(result_df, "doc_id", "kept")
    ] == ["12", "34", *texts[2:]]


def test_index_merges_equal_sized_levels_and_resumes_from_saved_levels(spark, tmp_path):
    texts = [
        generate_prose(100, 0),
        generate_prose(100, 1),
        generate_prose(100, 2),
        f"{generate_prose(20, 3)}|{generate_prose(100, 0)}",
    ]
    docs, levels, level_sizes = documents(spark, texts), [], []
    for doc_id in range(4):
        index = SuffixIndex(spark, 100, str(tmp_path), levels)
        matches = index.add(docs.filter(f"doc_id = {doc_id}"))
        levels = index.levels
        level_sizes.append([level.batches for level in levels])
    assert level_sizes == [[1], [2], [2, 1], [4]]
    buckets = [
        pq.read_table(file)["prefix"].to_pylist()
        for file in tmp_path.glob("level-4-*/*.parquet")
    ]
    assert buckets == list(map(sorted, buckets))
    assert (
        sum(map(len, buckets))
        == build_sparse_suffix_arrays(select_texts_with_id(docs), 100).count()
    )
    spans = by_id(extend_matches(select_texts_with_id(docs), matches, 100))
    assert spans.keys() == {0, 3}
    assert spans[0]["spans"] == [{"start": 0, "end": len(texts[0].encode())}]


def test_merge_scan_avoids_shuffle_and_duplicates_do_not_skew_buckets(spark, tmp_path):
    index = SuffixIndex(spark, 100, str(tmp_path / "it's"))
    passage = generate_prose(100, 0)
    tables_before = spark.catalog.listTables()
    suffixes_per_copy = build_sparse_suffix_arrays(
        select_texts_with_id(documents(spark, [passage])), 100
    ).count()
    assert (
        index.add(documents(spark, [passage] * 30).coalesce(1)).count()
        == 30 * suffixes_per_copy
    )
    index.add(
        documents(spark, [(30, passage), (31, generate_prose(100, 1))]), is_last=True
    )
    old_level, new_level = index.levels
    assert spark.read.parquet(old_level.path).count() == suffixes_per_copy
    scan_df = index.merge_scan(new_level, [old_level])
    assert Counter(values(scan_df, "doc_id")) == {
        0: suffixes_per_copy,
        30: suffixes_per_copy,
    }
    assert "Exchange" not in scan_df._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables() == tables_before


def test_index_stays_sparse_on_periodic_text(spark):
    assert (
        build_sparse_suffix_arrays(
            select_texts_with_id(documents(spark, ["a" * 100_000])), 400
        ).count()
        < 10
    )


def test_drop_repeats_preserves_valid_utf8_and_drops_fully_repeated_documents(spark):
    passage = generate_prose(60, 1)
    duplicate_text = generate_prose(60, 2)
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    texts = [
        (1, f"one<{passage}é1"),
        (2, f"two>{passage}è2"),
        (3, None),
        (4, ""),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, "x"),
    ]
    docs = with_clashing_columns(documents(spark, texts), "spans", "kept", "doc")
    result_df = drop_repeats(docs, 100, batches=1)
    assert result_df.columns == docs.columns
    assert rows(result_df, "doc_id", "text", "n_chars", "kept") == [
        (1, "one<1", 5, "mine"),
        (2, "two>2", 5, "mine"),
        (3, None, 0, "mine"),
        (4, "", 0, "mine"),
        (None, "x", 1, "mine"),
    ]
    assert drop_repeats(documents(spark, []), batches=2).count() == 0


def test_repeats_are_removed_per_row_for_null_or_duplicate_ids(spark):
    passage = generate_prose(60, 1)
    clean = generate_prose(90, 2)
    texts = [
        (1, f"<{passage}>"),
        (1, clean),
        (1, None),
        (1, f"so [{passage}]"),
        (None, f"({passage})"),
    ]
    result_df = cut_repeats(
        documents(spark, texts + [(2, generate_prose(60, 3))] * 50), 100, batches=1
    )
    duplicate_id_rows = sorted(
        (1, text.encode()) for text in ["<>", clean, "", "so []"]
    )
    assert rows(result_df, "doc_id", "kept") == [
        *duplicate_id_rows,
        *[(2, b"")] * 50,
        (None, b"()"),
    ]


def test_report_includes_passages_below_removal_threshold(spark, tmp_path):
    rng = random.Random(7)
    generate_words = lambda n_words, word_length: " ".join(
        "".join(rng.choices("abcdefgh", k=word_length)) for _ in range(n_words)
    )
    typical = generate_words(55, 5)
    short_words = generate_words(51, 2)
    too_few_words = generate_words(50, 2)
    removable = generate_words(80, 5)
    texts = [
        (1, f"A {typical} A"),
        (2, f"B {typical} B{removable}B"),
        (3, f"C{removable}C"),
        (4, f"D {short_words} D"),
        (4, f"E {too_few_words} E"),
    ]
    texts += [
        (5, f"F {too_few_words} F"),
        (6, None),
        *[(7, generate_words(60, 4))] * 3,
        (None, f"G {short_words} G"),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = repeated_passages(spark, str(tmp_path))
    assert rows(
        report_df, "doc_id", "n_removed", "n_spans", "n_passage_bytes", "n_passages"
    ) == [
        (1, 0, 0, len(typical) + 2, 1),
        (2, len(removable), 1, len(typical) + 2 + len(removable), 2),
        (3, len(removable), 1, len(removable), 1),
        (4, 0, 0, 0, 0),
        (4, 0, 0, len(short_words), 1),
        (5, 0, 0, 0, 0),
        (6, 0, 0, 0, 0),
        *[(7, 0, 0, 299, 1)] * 3,
        (None, 0, 0, len(short_words), 1),
    ]


def test_report_matches_brute_force_on_sample_corpus(spark, sample_data):
    docs = rows(read_corpus(spark, sample_data), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            docs, brute_force_remove_repeats([text for _, text in docs], 400)
        )
    ]
    expected = [
        removal_stats + passage_stats
        for removal_stats, passage_stats in zip(
            expected, brute_force_passages([text for _, text in docs])
        )
    ]
    assert rows(repeated_passages(spark, sample_data)) == expected

"""Tests for the five pipeline stages, using a corpus with one injected case per stage."""

from collections import Counter
from string import ascii_letters

import pytest

import corpus_pipeline
from hirelake.llm.corpus import read_corpus
from hirelake.sources.scratch import materialize
from tests.comparing import rows
from tests.llm.texts import documents, generate_prose, table, with_clashing_columns


def write_corpus(spark, data_dir, docs, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "benchmark", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {doc_id: generate_prose(200, doc_id) for doc_id in range(30)}
    passage = generate_prose(55, 100)
    benchmark_item = generate_prose(40, 101)
    injected = {
        40: None,
        41: "too short",
        42: generate_prose(200, 42).upper(),
        50: clean[0],
        51: f"{clean[1]} and a little more",
        60: f"{generate_prose(100, 60)}\n{passage}",
        61: f"{passage}\n{generate_prose(100, 61)}",
        70: f"{generate_prose(150, 70)} {benchmark_item}",
    }
    input_rows = [
        (doc_id, text, "en", ["a", "b", None][doc_id % 3], 0)
        for doc_id, text in (clean | injected).items()
    ]
    input_df = with_clashing_columns(
        table(spark, "documents", input_rows), "kept", "spans", "size"
    )
    data_dir = write_corpus(spark, tmp_path, input_df, [(1, benchmark_item)])

    docs, outputs = read_corpus(spark, data_dir), []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        outputs.append(rows(docs, "doc_id", "text"))

    *filtered, mixed = outputs
    actual = [sorted(dict(stage_rows).keys() - clean) for stage_rows in filtered]
    assert actual == [[50, 51, 60, 61, 70], *[[60, 61, 70]] * 2, [60, 61]]
    assert dict(filtered[-1]) == clean | {
        60: f"{generate_prose(100, 60)}\n",
        61: f"\n{generate_prose(100, 61)}",
    }
    words_per_source = Counter()
    for doc_id, text in mixed:
        words_per_source[doc_id % 3] += len(text.split())
    assert [words_per_source[source] for source in range(3)] == pytest.approx(
        [6200 * weight / 6 for weight in (1, 2, 3)], abs=16
    )


@pytest.mark.parametrize(
    ("stage", "dropped_rows"),
    [
        ("quality_rules", {0, 1}),
        ("near_duplicates", {4}),
        ("repeated_passages", {3, 4}),
        ("decontamination", set()),
        ("source_mix", {0, 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, dropped_rows
):
    texts = [
        (1, None),
        (2, ""),
        (3, generate_prose(30_000, 3)),
        *[(4, generate_prose(208, 4))] * 2,
    ]
    texts += [
        (5, generate_prose(208, 5)),
        (5, generate_prose(208, 6)),
        (None, generate_prose(208, 7)),
    ]
    docs = table(
        spark, "documents", [(doc_id, text, None, None, None) for doc_id, text in texts]
    )
    docs = with_clashing_columns(
        docs, "doc", "count", "row_key", "report", "digest", "pieces"
    )
    data_dir = write_corpus(spark, tmp_path, docs, [(None, None), (1, "")])
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, read_corpus(spark, data_dir), data_dir
    )
    assert result_df.dtypes == docs.dtypes

    def count_words(pairs):
        return Counter(
            (doc_id, word)
            for doc_id, text in pairs
            for word in (text.split() if text else [text])
        )

    expected = [pair for i, pair in enumerate(texts) if i not in dropped_rows]
    assert count_words(rows(result_df, "doc_id", "text")) == count_words(expected)


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(
    spark, tmp_path
):
    shortest_passage = " ".join(ascii_letters[:51])
    fifty_words = " ".join(f"w{i}" for i in range(50))
    accented = " ".join(f"é{letter}" for letter in ascii_letters)
    unique_text = " ".join(map(str, range(80)))
    expected_by_input = {
        f"Before {shortest_passage}": "Before ",
        f"{shortest_passage}\nafter": "\nafter",
        f"{accented} between {accented}": " between ",
    }
    unchanged = [
        f"one {fifty_words}",
        "same start",
        f"two {fifty_words}",
        "same again",
        unique_text,
        "",
        None,
    ]
    docs = documents(spark, [*expected_by_input, *unchanged, shortest_passage])
    result_df = corpus_pipeline.repeated_passages(spark, docs, str(tmp_path))
    assert dict(rows(result_df, "doc_id", "text")) == dict(
        enumerate([*expected_by_input.values(), *unchanged])
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mix_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, table(spark, "documents", []), [])
    )
    assert (mix_df.count(), mix_df.columns) == (
        0,
        ["doc_id", "text", "lang", "source", "n_chars"],
    )

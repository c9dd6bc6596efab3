"""Benchmark decontamination using suffix arrays of the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is then binary-searched in every shard to find its longest exact matches and their positions.
Only match results are shuffled, not the corpus. The benchmark is sent to the tasks in blocks of at most
``block_bytes`` plus one item; a larger benchmark requires one corpus scan per block, and each block's matches are
materialized before the next block is fetched.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null or empty text has no words
and matches nothing, and an oversized text gets its own shard. Each row is evaluated on its own text, even if its id is
null or not unique, and duplicate rows are reported once. Items that share an ``item_id`` are reported as one item, and
a null ``item_id`` as the empty string. An empty benchmark matches nothing. Other columns are ignored.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    desc,
    flatten,
    inline,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
)

from hirelake.llm.arrays import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_shards,
    split_words,
)
from hirelake.llm.corpus import (
    total_span_length,
    merge_spans,
    repartition_if_small,
    read_corpus,
    spans_or_empty,
    select_texts,
)
from hirelake.llm.identity import row_key
from hirelake.llm.suffix_arrays import SearchStep, search_suffixes, build_suffix_array
from hirelake.operators.ranking import first_per_key, with_running_total
from hirelake.operators.rows import union_all
from hirelake.sources.scratch import materialize

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5
BLOCK_BYTES = 8 << 20


class _Layout(NamedTuple):
    """Index of concatenated, separator-terminated texts: each text's start offset and each position's text index."""

    ids: pa.Array
    n_words: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, words: TokenizedTexts) -> "_Layout":
        return cls(
            ids,
            words.counts,
            lengths_to_offsets(words.counts + 1),
            np.repeat(np.arange(len(ids)), words.counts + 1),
        )


class _ShardSearch(NamedTuple):
    docs: _Layout
    items: _Layout
    order: np.ndarray
    steps: Iterator[SearchStep]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hit_percent: int = MAX_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the benchmark.

    A match qualifies if it has at least ``window_words`` words or covers an entire shorter item. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (matched words), ``item_ids`` (sorted as strings), ``longest_match`` (in words), ``spans``
    (matched word ranges) and ``contaminated``, which is true if at least ``max_hit_percent`` of the words match.
    """
    report = _compute_overlap(
        select_texts(docs), benchmark, window_words, max_hit_percent, block_bytes
    )
    return report.select("row_key.doc_id", *report.drop("row_key").columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_hit_percent: int = MAX_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    report = _compute_overlap(
        docs, benchmark, window_words, max_hit_percent, block_bytes
    )
    contaminated_keys = materialize(
        report.filter("contaminated").select("row_key"), "contaminated"
    )
    keyed_docs = docs.select(row_key("text"), struct("*").alias("doc"))
    return keyed_docs.join(contaminated_keys, "row_key", "left_anti").select("doc.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each item's longest exact match, with no minimum length: ``item_id, item_start, length, doc_id, start``.

    Starts are zero-based word offsets. Only one match is returned on a tie. Items with no matching word are omitted.
    """
    schema = "item_id string, item_start long, length long, doc_id long, start long"
    order = [desc("length"), col("item_start"), asc_nulls_last("doc_id"), col("start")]
    block_results = _search_shards(
        select_texts(docs), benchmark, block_bytes, _report_longest_matches, schema
    )
    matches = union_all(
        materialize(first_per_key(df, ["item_id"], order), "longest-matches")
        for df in block_results
    )
    return first_per_key(matches, ["item_id"], order)


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    max_hit_percent: int,
    block_bytes: int,
) -> DataFrame:
    """Build the ``find_contamination`` report, keyed by ``row_key``."""
    texts = docs.select(row_key("text"), "text")
    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, n_words long, longest_match long, item_ids array<string>, edges array<long>"
    block_results = _search_shards(
        texts,
        benchmark,
        block_bytes,
        lambda search: _report_hits(search, window_words),
        schema,
    )
    hits = union_all(materialize(df, "benchmark-hits") for df in block_results)
    totals = hits.groupBy("row_key").agg(
        F.max("n_words").alias("n_words"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        F.max("longest_match").alias("longest_match"),
    )
    span_bounds = col("edges")
    start_indices = sequence(lit(0), F.size(span_bounds) - 1, lit(2))
    spans = transform(
        start_indices,
        lambda i: struct(
            span_bounds[i].alias("start"), span_bounds[i + 1].alias("end")
        ),
    )
    merged = merge_spans(
        hits.filter("longest_match > 0").select("row_key", inline(spans)).distinct(),
        "row_key",
    )
    report = totals.join(merged, "row_key", "left").withColumn(
        "spans", spans_or_empty()
    )
    report = report.withColumn("n_hit", total_span_length(col("spans")))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= max_hit_percent * col("n_words")
    )
    columns = ["row_key", "n_words", "n_hit", "item_ids", "longest_match", "spans"]
    return report.select(*columns, is_contaminated.alias("contaminated"))


def _search_shards(
    texts: DataFrame,
    benchmark: DataFrame,
    block_bytes: int,
    report_fn: Callable[[_ShardSearch], pa.RecordBatch],
    schema: str,
) -> Iterator[DataFrame]:
    """Search all shards for each benchmark block, lazily producing one result DataFrame per block.

    ``texts`` has two columns: the document key, followed by ``text``.
    """

    def search_block(block: pa.Table) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_words = split_words(block["text"].combine_chunks(), PUNCTUATION_TABLE)
            items = _Layout.of(block["item_id"].combine_chunks(), item_words)
            for shard in iter_shards(batches, "text"):
                words = split_words(shard["text"], PUNCTUATION_TABLE)
                separators = len(words.vocabulary) + np.arange(shard.num_rows)
                symbols = np.insert(words.ids, words.bounds[1:], separators)
                shard_word_ids = (
                    pc.index_in(item_words.vocabulary, words.vocabulary)
                    .fill_null(-1)
                    .to_numpy()
                )
                query_symbols = np.insert(
                    shard_word_ids[item_words.ids], item_words.bounds[1:], -1
                )
                suffix_array = build_suffix_array(symbols)
                steps = search_suffixes(symbols, suffix_array, query_symbols)
                yield report_fn(
                    _ShardSearch(
                        _Layout.of(shard.column(0), words), items, suffix_array, steps
                    )
                )

        return texts.mapInArrow(search_partition, schema)

    return map(search_block, _iter_benchmark_blocks(benchmark, block_bytes))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    items = items.filter("text <> ''")
    item_bytes = octet_length("item_id") + octet_length("text")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items_with_totals = materialize(
        with_running_total(
            items.distinct(), [], [col("item_id"), col("text")], item_bytes
        ),
        "items",
    )
    for offset in range(0, total_bytes, block_bytes):
        block = items_with_totals.filter(
            col("running_total").between(offset + 1, offset + block_bytes)
        ).toArrow()
        if block.num_rows:
            yield block


def _report_hits(search: _ShardSearch, window_words: int) -> pa.RecordBatch:
    """Return the matched items and the matched span boundaries (``edges``) for each document in a shard."""
    docs, items = search.docs, search.items
    item_idx, low, high, length = _find_qualifying_matches(search, window_words)
    positions = search.order[concat_ranges(low, high - low)]
    item_idx = np.repeat(item_idx, high - low)
    length = np.repeat(length, high - low)
    doc_idx = docs.owners[positions]

    size = len(search.order)
    is_hit = (
        np.cumsum(
            np.bincount(positions, minlength=size)
            - np.bincount(positions + length, minlength=size)
        )
        > 0
    )
    span_bounds = np.flatnonzero(np.diff(is_hit, prepend=False))
    relative_bounds = span_bounds - docs.starts[docs.owners[span_bounds]]
    longest_match = np.zeros(len(docs.ids), np.int64)
    np.maximum.at(longest_match, doc_idx, length)
    doc_item_pairs = np.unique(doc_idx << 32 | item_idx)
    item_bounds = np.searchsorted(doc_item_pairs >> 32, np.arange(len(docs.ids) + 1))
    return pa.record_batch(
        {
            "row_key": docs.ids,
            "n_words": docs.n_words,
            "longest_match": longest_match,
            "item_ids": pa.ListArray.from_arrays(
                item_bounds, items.ids.take(doc_item_pairs & 0xFFFFFFFF)
            ),
            "edges": pa.ListArray.from_arrays(
                np.searchsorted(span_bounds, docs.starts), relative_bounds
            ),
        }
    )


def _find_qualifying_matches(search: _ShardSearch, window_words: int) -> np.ndarray:
    """Return the suffix array ranges where a qualifying match ends, as array rows ``item_idx, low, high, length``."""
    matches = [np.empty((4, 0), np.int64)]
    for step in search.steps:
        item_idx = search.items.owners[step.queries]
        qualifies = step.length >= np.minimum(
            window_words, search.items.n_words[item_idx]
        )
        for low, high in ((step.low, step.next_low), (step.next_high, step.high)):
            matches.append(
                np.stack([item_idx, low, high, np.full_like(low, step.length)])[
                    :, qualifies & (low < high)
                ]
            )
    return np.unique(np.concatenate(matches, axis=1), axis=1)


def _report_longest_matches(search: _ShardSearch) -> pa.RecordBatch:
    docs, items = search.docs, search.items
    lengths, queries, positions = np.zeros((3, len(items.ids)), np.int64)
    for step in search.steps:
        is_first = run_start_mask(items.owners[step.queries])
        item_idx = items.owners[step.queries[is_first]]
        lengths[item_idx], queries[item_idx], positions[item_idx] = (
            step.length,
            step.queries[is_first],
            search.order[step.low[is_first]],
        )
    item_idx = np.flatnonzero(lengths)
    doc_idx = docs.owners[positions[item_idx]]
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_idx),
            "item_start": queries[item_idx] - items.starts[item_idx],
            "length": lengths[item_idx],
            "doc_id": docs.ids.take(doc_idx),
            "start": positions[item_idx] - docs.starts[doc_idx],
        }
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matched items and contamination flag."""
    report = find_contamination(
        repartition_if_small(read_corpus(spark, data_dir)),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )

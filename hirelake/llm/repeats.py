"""Exact substring deduplication: remove long repeated passages from a corpus using suffix arrays.

The corpus is added in batches to a ``SuffixIndex``, whose merge scans return candidate suffixes for long matches.
Only the text around those candidates is then sorted in suffix order to find the exact byte range of each match:
a substring is a duplicate if a suffix with the same prefix has a substring with the same 128-bit fingerprint. Each
task compares one bounded chunk at a time. A prefix at a chunk boundary may continue in other chunks, even across a
third of the corpus, so its distinct substrings are compared in a second pass, partitioned evenly by fingerprint.

Texts are treated as UTF-8 bytes, and matches never cross documents. Null text is treated as empty, text shorter than
``min_bytes`` is unchanged, and long text is not truncated. Duplicate rows count as repeats, so both lose their text.
Each row is processed using its own text, even if its ID is null or not unique. Empty input gives empty output.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.arrays import (
    WHITESPACE_TABLE,
    flatten_to_bytes,
    concat_ranges,
    run_start_mask,
    iter_shards,
)
from hirelake.llm.corpus import (
    total_span_length,
    select_texts_with_id,
    merge_spans,
    repartition_if_small,
    read_corpus,
    cleanup_shuffle_files,
    spans_or_empty,
    select_texts,
    replace_text,
)
from hirelake.llm.fingerprints import HASH_BASES, RollingHash
from hirelake.llm.identity import cap_duplicate_rows, assign_surrogate_ids
from hirelake.llm.suffix_index import SuffixIndex, sort_suffixes
from hirelake.operators.joins import lookup_join
from hirelake.operators.rows import union_all
from hirelake.sources.scratch import materialize, materialize_and_clean_up

MIN_BYTES = 400
# A passage must meet either threshold. Shorter repeats are mostly common phrases that occur naturally.
PASSAGE_BYTES = 250
PASSAGE_WORDS = 51
BATCHES = 4
CHUNK_BYTES = 1 << 20
# Approximate maximum number of substrings per task in the second comparison pass.
STRINGS_PER_BUCKET = 4_000_000
RUNS_PER_BATCH = 1 << 16

# Substring record for the second comparison pass. A negative start marks a known duplicate.
FINGERPRINT_DTYPE = np.dtype(
    [("high", np.uint64), ("low", np.uint64), ("doc_id", np.int64), ("start", np.int32)]
)
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bucket": pa.int64(),
        "strings": pa.binary(),
    }
)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = BATCHES,
    min_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains repeated text.

    A span is a maximal byte range covered by substrings of ``min_bytes`` that also occur elsewhere, including at
    overlapping offsets in the same document. All occurrences count, including the first. ``batches`` does not affect
    the result. If ``min_words`` is set, repeated n-grams of that many words also count, regardless of byte length.
    Results are keyed only by ID: an ID with several texts gets all of their spans, and null IDs are excluded.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)

    def scan_batches() -> DataFrame:
        index = SuffixIndex(spark, min_bytes)
        batch_number = pmod(xxhash64("doc_id"), lit(batches))
        return union_all(
            index.add(texts.where(batch_number == i), i == batches - 1)
            for i in range(batches)
        )

    def find_spans() -> DataFrame:
        matches = materialize_and_clean_up(spark, scan_batches, "matching-suffixes")
        ngram_spans = (
            [_find_repeated_short_ngrams(texts, min_words, min_bytes)]
            if min_words
            else []
        )
        return extend_matches(texts, matches, min_bytes, ngram_spans)

    # Avoid a broadcast join: spans grow with the corpus, and Spark's file-based estimate is far below their memory use.
    return materialize_and_clean_up(spark, find_spans, "spans").hint("merge")


def cut_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = BATCHES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, repeated ``spans`` and the ``kept`` bytes per row. Other columns are ignored.

    If ``passage_words`` is set, also return ``passages``: the ranges covered by repeats of that many whole words or
    of ``PASSAGE_BYTES``. These include the ``spans`` as well as repeats that are too short to be removed.
    """
    if passage_words:
        df = _with_repeated_passages(
            select_texts(docs), min_bytes, batches, passage_words
        )
        extra_cols = ["passages"]
    else:
        df = _with_repeated_spans(select_texts(docs), min_bytes, batches).select(
            "doc.*", "spans"
        )
        extra_cols = []
    data = coalesce("text", lit("")).cast("binary")
    n_bytes = length(data).cast("long").alias("n_bytes")
    spans = spans_or_empty().alias("spans")
    return _remove_spans(
        df.select("doc_id", n_bytes, spans, data.alias("kept"), *extra_cols)
    )


def drop_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = BATCHES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated passages from ``docs``, preserving all columns.

    Characters split by a span boundary are removed too. Documents reduced to only whitespace are dropped.
    """
    df = _with_repeated_spans(docs, min_bytes, batches, min_words)
    has_spans = col("spans").isNotNull()
    df = df.withColumn("kept", when(has_spans, col("doc.text").cast("binary")))
    df = _remove_spans(df, whole_characters=True)
    deduped_text = col("kept").cast("string")
    doc = when(
        has_spans, replace_text(col("doc"), deduped_text, docs.columns)
    ).otherwise(col("doc"))
    return (
        df.where(~has_spans | deduped_text.rlike(r"\S"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def extend_matches(
    texts: DataFrame,
    matches: DataFrame,
    min_bytes: int,
    known_spans: Sequence[DataFrame] = (),
) -> DataFrame:
    """Extend the candidate suffixes from ``SuffixIndex.add`` into exact ``spans`` for each document with repeats.

    Any ``known_spans``, given as rows of ``doc_id, start, end``, are merged into the result.
    """
    spark = texts.sparkSession
    n_buckets = math.ceil(matches.count() * min_bytes / STRINGS_PER_BUCKET)
    n_buckets = max(n_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def compare_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashers = [RollingHash(base) for base in HASH_BASES]
        for chunk in iter_shards(batches, "context", CHUNK_BYTES):
            yield from _compare_chunk(chunk, hashers, min_bytes, n_buckets)

    def compare_bucket(bucket: pa.Table) -> pa.Table:
        fingerprints = np.concatenate(
            [
                flatten_to_bytes(chunk)[0].view(FINGERPRINT_DTYPE)
                for chunk in bucket["strings"].chunks
            ]
        )
        order, _, has_duplicate = _sort_fingerprints(
            fingerprints["high"], fingerprints["low"]
        )
        duplicates = np.sort(
            fingerprints[order[has_duplicate]], order=["doc_id", "start"]
        )
        duplicates = duplicates[duplicates["start"] >= 0]
        return pa.table(
            _starts_to_spans(
                duplicates["doc_id"], duplicates["start"].astype(np.int64), min_bytes
            )
        )

    first_pass = sort_suffixes(_with_match_context(texts, matches)).mapInArrow(
        compare_chunks, from_arrow_schema(MATCH_SCHEMA)
    )
    first_pass = materialize(first_pass, "repeats")
    cleanup_shuffle_files(spark)
    buckets = (
        first_pass.where("bucket IS NOT NULL")
        .select("bucket", "strings")
        .groupBy("bucket")
    )
    spans = [
        first_pass.where("bucket IS NULL").select("doc_id", "start", "end"),
        buckets.applyInArrow(compare_bucket, "doc_id long, start long, end long"),
        matches.where("run_end IS NOT NULL").select(
            "doc_id", "start", col("run_end").alias("end")
        ),
    ]
    return merge_spans(union_all([*spans, *known_spans]))


def _with_repeated_spans(
    docs: DataFrame, min_bytes: int, batches: int, min_words: int | None = None
) -> DataFrame:
    """Return each row as a ``doc`` struct with the repeated ``spans`` of its own text, or null if there are none.

    Two copies of a row are enough to detect its repeats, so at most two are indexed and their spans are joined to all.
    """
    df = assign_surrogate_ids(docs)
    texts = cap_duplicate_rows(df, copies=2).select("doc_id", "doc.text")
    return df.select("doc_id", "doc").join(
        find_repeated_spans(texts, min_bytes, batches, min_words), "doc_id", "left"
    )


def _with_repeated_passages(
    texts: DataFrame, min_bytes: int, batches: int, min_words: int
) -> DataFrame:
    """Add each row's ``passages`` and the ``spans`` of ``min_bytes`` within them (null if there are no spans).

    Every occurrence of a repeated substring of ``min_bytes`` lies in a passage at least that long. The full corpus is
    therefore searched for passages, and only texts with a long enough passage are searched again for spans.
    """
    df = _with_repeated_spans(texts, min(min_bytes, PASSAGE_BYTES), batches, min_words)
    cleanup_shuffle_files(texts.sparkSession)
    df = materialize(df.select("doc.*", spans_or_empty().alias("passages")), "passages")
    has_long_passage = exists(
        "passages", lambda passage: passage["end"] - passage["start"] >= min_bytes
    )
    with_spans = _with_repeated_spans(
        df.where(has_long_passage), min_bytes, batches=1
    ).select("doc.*", "spans")
    return with_spans.unionByName(df.where(~has_long_passage), allowMissingColumns=True)


def _find_repeated_short_ngrams(
    texts: DataFrame, n_words: int, min_bytes: int
) -> DataFrame:
    """Return ``doc_id, start, end`` for each repeated n-gram of ``n_words`` below the index's ``min_bytes`` threshold.

    Few n-grams in prose are that short, so all of them are compared using 128-bit digests.
    """

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text"):
            data, offsets = flatten_to_bytes(shard["text"])
            # Pad with spaces so that words from adjacent texts do not merge.
            padded, text_starts = (
                np.insert(data, offsets, ord(" ")).tobytes(),
                offsets + np.arange(len(offsets)) + 1,
            )
            is_space = np.frombuffer(
                padded.translate(WHITESPACE_TABLE), np.uint8
            ) == ord(" ")
            word_boundaries = np.flatnonzero(np.diff(is_space)) + 1
            ends = word_boundaries[2 * n_words - 1 :: 2]
            starts = word_boundaries[::2][: len(ends)]
            short_indices = np.flatnonzero(ends - starts < min_bytes)
            for indices in np.split(
                short_indices, range(RUNS_PER_BATCH, len(short_indices), RUNS_PER_BATCH)
            ):
                rows = np.searchsorted(text_starts, starts[indices], "right") - 1
                ranges = zip(starts[indices].tolist(), ends[indices].tolist())
                columns = {
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(padded[a:b]) for a, b in ranges],
                        pa.binary(),
                    ),
                    "doc_id": shard["doc_id"].take(rows),
                    "start": starts[indices] - text_starts[rows],
                    "end": ends[indices] - text_starts[rows],
                }
                yield pa.record_batch(columns).filter(
                    pa.array(ends[indices] < text_starts[rows + 1])
                )

    ngrams = materialize(
        texts.mapInArrow(
            hash_ngrams, "digest binary, doc_id long, start long, end long"
        ),
        "short-runs",
    )
    duplicate_digests = ngrams.groupBy("digest").count().where("count > 1")
    return lookup_join(ngrams, duplicate_digests, ["digest"], "left_semi").select(
        "doc_id", "start", "end"
    )


def _with_match_context(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each matching suffix with its ``context``: the bytes covering all substrings it is the minimizer of."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text"):
            data, offsets = flatten_to_bytes(shard["text"])
            rows = np.repeat(
                np.arange(shard.num_rows),
                pc.list_value_length(shard["suffixes"]).to_numpy(),
            )
            prefixes, starts, lengths = shard["suffixes"].flatten().flatten()
            buffer_starts = offsets[rows] + starts.to_numpy()
            buffer_ends, buffer = buffer_starts + lengths.to_numpy(), data.tobytes()
            contexts = pa.array(
                [
                    buffer[start:end]
                    for start, end in zip(buffer_starts.tolist(), buffer_ends.tolist())
                ],
                pa.binary(),
            )
            columns = {
                "prefix": prefixes,
                "doc_id": shard["doc_id"].take(rows),
                "start": starts,
                "context": contexts,
            }
            yield pa.record_batch(columns).filter(
                pa.array(buffer_ends <= offsets[rows + 1])
            )

    # Several scans can return the same suffix, so deduplicate to prevent self-matches.
    distinct_matches = matches.repartition("doc_id").distinct()
    suffixes = distinct_matches.groupBy("doc_id").agg(
        collect_list(struct("prefix", "start", "length")).alias("suffixes")
    )
    matched_texts = texts.join(suffixes.hint("merge"), "doc_id")
    return matched_texts.mapInArrow(
        extract_contexts, "prefix binary, doc_id long, start long, context binary"
    )


def _compare_chunk(
    chunk: pa.RecordBatch, hashers: list[RollingHash], min_bytes: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within a chunk of sorted suffixes, then the fingerprints that may match other chunks."""
    data, offsets = flatten_to_bytes(chunk["context"])
    counts = np.diff(offsets) - min_bytes + 1
    positions = concat_ranges(offsets[:-1], counts)
    rows = np.repeat(np.arange(chunk.num_rows), counts)
    doc_ids = chunk["doc_id"].to_numpy()[rows]
    starts = concat_ranges(chunk["start"].to_numpy(), counts)
    high, low = (
        hasher.load(data).of(positions, positions + min_bytes) for hasher in hashers
    )
    order, is_first, has_duplicate = _sort_fingerprints(high, low)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order] = has_duplicate
    yield _build_match_batch(
        _starts_to_spans(doc_ids[is_repeated], starts[is_repeated], min_bytes)
    )

    prefixes = chunk["prefix"]
    at_boundary = pc.is_in(prefixes, prefixes.take([0, len(prefixes) - 1])).to_numpy(
        zero_copy_only=False
    )
    candidates = order[is_first & at_boundary[rows[order]]]
    columns = [
        high[candidates],
        low[candidates],
        doc_ids[candidates],
        np.where(is_repeated[candidates], -1, starts[candidates]),
    ]
    buckets = (
        (high[candidates] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    parts = np.split(
        np.asarray(np.rec.fromarrays(columns, FINGERPRINT_DTYPE)), bucket_starts[1:]
    )
    yield _build_match_batch(
        {
            "bucket": buckets[bucket_starts],
            "strings": [part.tobytes() for part in parts],
        }
    )


def _sort_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fingerprint sort indices and, in sorted order, masks of first occurrences and duplicated values."""
    order = np.argsort(high)
    is_first = run_start_mask(high[order])
    if (run_start_mask(low[order]) & ~is_first).any():
        order = np.lexsort((low, high))
        is_first = run_start_mask(high[order], low[order])
    return order, is_first, ~(is_first & np.roll(is_first, -1))


def _starts_to_spans(
    doc_ids: np.ndarray, starts: np.ndarray, min_bytes: int
) -> dict[str, np.ndarray]:
    """Merge each run of substrings with consecutive start offsets into one span."""
    is_first = run_start_mask(doc_ids, starts - np.arange(len(starts)))
    return {
        "doc_id": doc_ids[is_first],
        "start": starts[is_first],
        "end": starts[np.roll(is_first, -1)] + min_bytes,
    }


def _build_match_batch(columns: dict) -> pa.RecordBatch:
    (n_rows,) = {len(column) for column in columns.values()}
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in MATCH_SCHEMA
    ]
    return pa.record_batch(arrays, schema=MATCH_SCHEMA)


def _remove_spans(df: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Remove each row's ``spans``, if any, from its binary ``kept`` column."""

    def remove_from_text(data: bytes | None, spans: list[dict] | None) -> bytes | None:
        if not spans:
            return data
        boundaries = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(data),
        ]
        segments = (
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        return b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "kept"):
            deduped = pa.array(
                list(
                    map(
                        remove_from_text,
                        shard["kept"].to_pylist(),
                        shard["spans"].to_pylist(),
                    )
                ),
                pa.binary(),
            )
            yield shard.set_column(
                shard.schema.get_field_index("kept"), "kept", deduped
            )

    return df.mapInArrow(remove_from_batches, df.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the number of bytes in repeated 400-byte substrings and a digest of the remaining bytes.

    The last two columns count all repeated passages of over 50 words or at least 250 bytes, whether removed or not.
    """
    return cut_repeats(
        repartition_if_small(read_corpus(spark, data_dir)), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        total_span_length(col("passages")).alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )

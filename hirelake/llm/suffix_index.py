"""An incremental index of suffix arrays whose sizes are powers of two (Bentley and Saxe's logarithmic method).

Suffix arrays are built for each new batch of documents and merge-scanned against the existing levels. Levels with
the same number of batches are then compacted into one. After n batches there are at most log2(n) + 1 levels, and no
suffix has been shuffled more than that many times: all levels share the same bucketing by prefix, so scans need no
shuffle.

A full suffix array is several times larger than its text, so these are sparse. Each substring of ``min_bytes`` has a
content-defined minimizer position, and only suffixes at those positions are indexed, about two per ``min_bytes`` of
text. Equal substrings share a minimizer, so no long match is missed. Suffixes are sorted by their first
``PREFIX_BYTES`` bytes.

A suffix is a row of ``prefix, doc_id, start, length, run_end``. The ``length`` bytes from ``start`` cover all
substrings with that minimizer. In periodic text, consecutive equal rows collapse into one that extends to ``run_end``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.arrays import flatten_to_bytes, run_start_mask, iter_shards
from hirelake.llm.corpus import select_texts_with_id, cleanup_shuffle_files
from hirelake.llm.fingerprints import RollingHash, minimizers
from hirelake.operators.rows import union_all
from hirelake.sources.files import Folder
from hirelake.sources.scratch import materialize, scratch_path

PREFIX_BYTES = 32
SUFFIX_SCHEMA = "prefix binary, doc_id long, start long, length long, run_end long"
SCANNED_SUFFIX_SCHEMA = f"{SUFFIX_SCHEMA}, is_first boolean, matches boolean"
# Break ties by position so range partitioning can split a skewed prefix, such as one in a third of the documents.
SUFFIX_SORT_KEYS = ("prefix", "doc_id", "start")
# Number of substrings whose minimizers are computed together, sized so that the arrays fit in the CPU cache.
STRINGS_PER_BATCH = 1 << 15

_BUCKET_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)


class IndexLevel(NamedTuple):
    """A Parquet folder holding the suffixes of ``batches`` batches, sorted within each of its ``buckets``."""

    path: str
    batches: int
    buckets: int


class SuffixIndex:
    """A multi-level suffix index. To resume in a later run, use a persistent ``folder`` and pass in its ``levels``.

    A new index has one bucket per shuffle partition of the session, and that count stays fixed. Levels are always
    written to new subfolders, so a failed ``add`` leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_bytes: int,
        folder: str | None = None,
        levels: Sequence[IndexLevel] = (),
    ):
        self.spark, self.min_bytes = spark, min_bytes
        self.folder = Folder(spark, folder or scratch_path(spark, "suffix-index")).uri
        self.levels = list(levels)
        self.buckets = (
            levels[0].buckets
            if levels
            else min(int(spark.conf.get(key)) for key in _BUCKET_CONFIG_KEYS)
        )

    def add(self, batch: DataFrame, is_last: bool = False) -> DataFrame:
        """Index a batch and return the candidate suffixes for its long matches, from this and earlier batches.

        Suffixes that match within a task are returned immediately, and only the first is indexed. The combined
        results of all calls therefore contain every matching suffix, and frequent passages cannot skew a bucket.
        Compacting levels only benefits later batches, so it is skipped when ``is_last`` is set.
        """
        suffixes = build_sparse_suffix_arrays(
            select_texts_with_id(batch), self.min_bytes
        )
        suffixes = materialize(
            suffixes.mapInArrow(_scan_neighbours, SCANNED_SUFFIX_SCHEMA),
            "suffix-arrays",
        )
        new_level = self._write(
            suffixes.filter("is_first").drop("is_first", "matches"), 1
        )
        local_matches = suffixes.filter("matches").drop("is_first", "matches")
        matches = materialize(
            local_matches.union(self.merge_scan(new_level, self.levels).distinct()),
            "matching-suffixes",
        )

        levels = [*self.levels, new_level]
        while (
            not is_last and len(levels) > 1 and levels[-2].batches == levels[-1].batches
        ):
            levels[-2:] = [
                self._write(
                    union_all(map(self._read, levels[-2:])), 2 * levels[-1].batches
                )
            ]
        self.levels = levels
        cleanup_shuffle_files(self.spark)
        return matches

    def merge_scan(
        self, new_level: IndexLevel, levels: Sequence[IndexLevel]
    ) -> DataFrame:
        """Return the suffixes that share a prefix within ``new_level``, or between it and one of ``levels``.

        Each task joins a bucket of ``new_level`` with the same bucket of another level, so no shuffle is needed.
        """
        new_df = self._read(new_level)
        join_pairs = [(new_df, new_df.groupBy("prefix").count().filter("count > 1"))]
        for existing_df in map(self._read, levels):
            join_pairs += [(new_df, existing_df), (existing_df, new_df)]
        return union_all(
            left.join(right.hint("merge"), "prefix", "left_semi")
            for left, right in join_pairs
        )

    def _read(self, level: IndexLevel) -> DataFrame:
        with self._as_table(level) as name:
            return self.spark.table(name)

    def _write(self, suffixes: DataFrame, batches: int) -> IndexLevel:
        level = IndexLevel(
            f"{self.folder}/level-{batches}-{uuid4().hex}", batches, self.buckets
        )
        with self._as_table(level) as name:
            suffixes.repartition(level.buckets, "prefix").write.insertInto(name)
        return level

    @contextmanager
    def _as_table(self, level: IndexLevel) -> Iterator[str]:
        """Temporarily register a level as a table, since Spark reads bucketing metadata only from its catalog.

        The table is external, so dropping it does not delete the files.
        """
        name = f"suffix_level_{uuid4().hex}"
        location = level.path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY (prefix) SORTED BY ({', '.join(SUFFIX_SORT_KEYS)}) INTO {level.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {name} ({SUFFIX_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")


def sort_suffixes(suffixes: DataFrame) -> DataFrame:
    return suffixes.repartitionByRange(*SUFFIX_SORT_KEYS).sortWithinPartitions(
        *SUFFIX_SORT_KEYS
    )


def build_sparse_suffix_arrays(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Build one sorted array of the suffixes at minimizer positions for each partition of ``texts``."""
    prefix_length = min(PREFIX_BYTES, (min_bytes + 1) // 2)

    def select_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for shard in iter_shards(batches, "text"):
            data, offsets = flatten_to_bytes(shard["text"])
            chunk_starts = range(0, len(data) - min_bytes + 1, STRINGS_PER_BATCH)
            if not chunk_starts:
                continue
            selected = [
                _select_suffix_positions(
                    data, offsets, start, min_bytes, prefix_length, hasher
                )
                for start in chunk_starts
            ]
            rows, positions, starts, ends, run_ends = np.concatenate(selected, axis=1)
            prefixes = pa.py_buffer(
                sliding_window_view(data, prefix_length)[positions].tobytes()
            )
            yield pa.record_batch(
                {
                    "prefix": pa.Array.from_buffers(
                        pa.binary(prefix_length), len(rows), [None, prefixes]
                    ).cast(pa.binary()),
                    "doc_id": shard["doc_id"].take(rows),
                    "start": starts - offsets[rows],
                    "length": ends - starts,
                    "run_end": pa.array(
                        run_ends - offsets[rows], mask=run_ends == ends
                    ),
                }
            )

    return texts.mapInArrow(select_suffixes, SUFFIX_SCHEMA).sortWithinPartitions(
        *SUFFIX_SORT_KEYS
    )


def _select_suffix_positions(
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    min_bytes: int,
    prefix_length: int,
    hasher: RollingHash,
) -> np.ndarray:
    """Return stacked arrays ``row, position, start, end, run_end`` for substrings starting in one chunk of a shard."""
    chunk = data[chunk_start : chunk_start + STRINGS_PER_BATCH + min_bytes - 1]
    minimizer_positions = minimizers(
        hasher.load(chunk).of_all(prefix_length), min_bytes - prefix_length + 1
    )
    text_boundaries = (
        offsets[
            slice(*np.searchsorted(offsets, [chunk_start, chunk_start + len(chunk)]))
        ]
        - chunk_start
    )
    is_split = np.append(run_start_mask(minimizer_positions), True)
    is_split[
        np.concatenate([text_boundaries, text_boundaries - min_bytes + 1]).clip(
            0, len(minimizer_positions)
        )
    ] = True
    split_points = np.flatnonzero(is_split)
    starts = split_points[:-1]
    ends = split_points[1:] - 1 + min_bytes
    rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
    in_bounds = chunk_start + ends <= offsets[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]

    is_first = run_start_mask(rows, ends - starts, hasher.of(starts, ends))
    positions = np.stack(
        [
            minimizer_positions[starts[is_first]],
            starts[is_first],
            ends[is_first],
            ends[np.roll(is_first, -1)],
        ]
    )
    return np.vstack([rows[is_first], chunk_start + positions])


def _scan_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag whether each sorted suffix ``is_first`` with its prefix, and ``matches`` an adjacent suffix or itself."""
    for batch in batches:
        prefixes = batch["prefix"]
        same_prefix = pc.equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_periodic = batch["run_end"].is_valid().to_numpy(zero_copy_only=False)
        matches_previous = np.append(False, same_prefix)
        matches_next = np.append(same_prefix, False)
        scanned = batch.append_column("is_first", pa.array(~matches_previous))
        yield scanned.append_column(
            "matches", pa.array(matches_previous | matches_next | is_periodic)
        )

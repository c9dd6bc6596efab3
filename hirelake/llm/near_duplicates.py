"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

A skewed bucket may hold a third of the corpus, so a bucket's pairs are never fully enumerated.

1. Documents with identical shingle sets are deduplicated, with the first one as their representative.
2. Each bucket member is verified against the bucket's hub (its first document), which links most near-duplicates in
   linear time.
3. A bucket that still spans several connected components is split into tiles of bounded size, skipping pairs within
   its largest component. In each tile, sketches prune pairs that cannot match, and each document emits a limited
   number of top candidates from other components.
4. While any document has candidates left, step 3 is repeated on the merged components with a higher limit, but only
   for those documents and candidates. The rest of the bucket is not reprocessed, however large it is.

Two documents that share a bucket and meet the similarity threshold therefore always end up in the same group, and no
other pairs are linked directly.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.arrays import lengths_to_offsets, iter_shards
from hirelake.llm.corpus import (
    repartition_if_small,
    read_corpus,
    cleanup_shuffle_files,
    select_texts,
)
from hirelake.llm.identity import cap_duplicate_rows, assign_surrogate_ids
from hirelake.llm.minhash import (
    CirculantMinHash,
    SimilarityConfig,
    band_keys,
    symmetric_difference_size,
    fold_sketch,
    build_parity_sketch,
    build_shingle_sets,
)
from hirelake.operators.components import connected_components
from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import materialize, materialize_and_clean_up

TILE_SIZE = 1000
INITIAL_CANDIDATE_LIMIT = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Text is split
    on ASCII whitespace, with A-Z lowercased. Null or empty text has no shingles and matches nothing; long text is not
    truncated. Empty input returns no rows, and other columns are ignored.

    Duplicate rows count once, and different texts with the same id are separate documents. Null ids sort last. Exactly
    one document per group is kept, chosen deterministically even if several share the smallest id.
    """
    groups = _cluster_documents(
        cap_duplicate_rows(assign_surrogate_ids(select_texts(docs))),
        similarity,
        tile_size,
    )
    return groups.select(
        col("given_id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``find_near_duplicate_groups`` keeps for each group, with all columns of ``docs``."""
    keyed_docs = cap_duplicate_rows(assign_surrogate_ids(docs))

    def find_duplicate_ids() -> DataFrame:
        return (
            _cluster_documents(keyed_docs, similarity, TILE_SIZE)
            .where("NOT kept")
            .select("doc_id")
        )

    duplicate_ids = materialize_and_clean_up(
        docs.sparkSession, find_duplicate_ids, "duplicates"
    )
    return keyed_docs.join(duplicate_ids, "doc_id", "left_anti").select("doc.*")


def _cluster_documents(
    keyed_docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Cluster rows keyed by a unique surrogate ``doc_id``, labeling each group with an original id (``given_id``)."""
    texts = keyed_docs.select(
        "doc_id", col("doc.doc_id").cast("long").alias("given_id"), "doc.text"
    )
    signatures = materialize(_compute_signatures(texts, similarity), "signatures")
    first_ids = (
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    canonical_ids = lookup_join(signatures.drop("buckets"), first_ids, ["digest"]).drop(
        "digest"
    )
    canonical_ids = materialize(
        canonical_ids.withColumn("first", coalesce("first", "doc_id")), "copies"
    )
    members = _find_bucket_members(
        signatures.join(canonical_ids.where("doc_id = first"), "doc_id", "left_semi")
    )
    candidate_ids = materialize(members.select("doc_id").distinct(), "candidates")
    candidate_texts = texts.drop("given_id").join(candidate_ids, "doc_id", "left_semi")
    sets = materialize(
        _compute_shingle_sets(candidate_texts, similarity), "shingle-sets"
    )
    cleanup_shuffle_files(keyed_docs.sparkSession)

    seen_pairs = members.where("doc_id <> hub").select(
        least("doc_id", "hub"), greatest("doc_id", "hub")
    )
    seen_pairs = seen_pairs.toDF("a", "b").distinct()
    exact_pairs = canonical_ids.select(
        col("first").alias("a"), col("doc_id").alias("b")
    )
    groups = materialize(
        connected_components(
            exact_pairs.union(_verify_pairs(seen_pairs, sets, similarity))
        ),
        "groups",
    )
    pending = members.where("doc_id <> hub AND size > 2").select("bucket", "doc_id")
    limit = INITIAL_CANDIDATE_LIMIT
    while not pending.isEmpty():
        tiles = _tiles(_with_component(pending, groups, "doc_id"), sets, tile_size)
        candidates = materialize(
            _generate_candidate_pairs(tiles, similarity, limit), "proposals"
        )
        pairs = candidates.select("a", "b").dropna()
        pending = candidates.select("bucket", "doc_id").dropna()
        if not pairs.isEmpty():
            groups = _merge_components(
                groups,
                _verify_pairs(
                    pairs.join(seen_pairs, ["a", "b"], "left_anti"), sets, similarity
                ),
            )
            seen_pairs = seen_pairs.union(pairs)
        limit *= INITIAL_CANDIDATE_LIMIT
    return _with_representatives(canonical_ids.drop("first"), groups)


def _with_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the original id of each group's representative as ``component_id``, and mark that document as ``kept``."""
    sort_key = struct(isnull("given_id").alias("has_no_id"), "given_id", "doc_id")
    membership = groups.withColumnRenamed("node", "doc_id")
    representatives = (
        docs.join(membership, "doc_id")
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"))
    )
    joined = docs.join(
        lookup_join(membership, representatives, ["component"]), "doc_id", "left"
    )
    representative = coalesce("leader", sort_key)
    is_kept = representative["doc_id"] == col("doc_id")
    return joined.select(
        *docs.columns,
        representative["given_id"].alias("component_id"),
        is_kept.alias("kept"),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_hashes = similarity.bands * similarity.band_rows

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = CirculantMinHash(n_hashes, similarity.seed)
        for shard in iter_shards(batches, "text"):
            sets = build_shingle_sets(shard["text"], similarity.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            signatures = np.array(
                [minhash.signature(shingles) for shingles in sets if len(shingles)]
            )
            keys = band_keys(signatures.reshape(-1, n_hashes), similarity.band_rows)
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "given_id": shard["given_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        lengths_to_offsets(sizes > 0) * similarity.bands, keys.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, given_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _find_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with the bucket's ``size`` and its smallest id as ``hub``."""
    members = signatures.select("doc_id", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("hub")
    )
    return materialize(
        lookup_join(members, buckets.where("size > 1"), ["bucket"], "inner"), "buckets"
    )


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "text"):
            sets = build_shingle_sets(shard["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "sketch": [build_parity_sketch(shingles) for shingles in sets],
                    "shingles": [shingles.tobytes() for shingles in sets],
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, n_shingles long, sketch binary, shingles binary"
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs ``a, b`` whose exact Jaccard similarity meets the threshold."""

    def is_match(left: bytes, right: bytes) -> bool:
        a = np.frombuffer(left, np.uint64)
        b = np.frombuffer(right, np.uint64)
        return len(a) > 0 and bool(
            similarity.allows(len(a) + len(b), symmetric_difference_size(a, b))
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "set_a"):
            mask = list(
                map(is_match, shard["set_a"].to_pylist(), shard["set_b"].to_pylist())
            )
            yield shard.select(["a", "b"]).filter(pa.array(mask))

    for id_col in "ab":
        pairs = pairs.join(
            sets.select(
                col("doc_id").alias(id_col), col("shingles").alias(f"set_{id_col}")
            ),
            id_col,
        )
    return pairs.mapInArrow(verify_batches, "a long, b long")


def _tiles(members: DataFrame, sets: DataFrame, side: int) -> DataFrame:
    """Split multi-component buckets into blocks and collect the ``members`` of each block pair (tile) to compare.

    Documents outside a bucket's largest component are hashed into its first ``loose`` blocks. Every tile includes at
    least one of those blocks.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))
    block_counts = component_sizes.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        ceil((F.sum("count") - largest["count"]) / side).alias("loose"),
        ceil(largest["count"] / side).alias("settled"),
    )
    df = lookup_join(
        members, block_counts.where("loose > 0"), ["bucket"], "inner"
    ).join(sets.drop("shingles"), "doc_id")
    n_minor_blocks = col("loose")
    n_main_blocks = col("settled")
    doc_hash = xxhash64("doc_id")
    is_minor = col("component") != col("largest")
    df = df.withColumn(
        "block",
        when(is_minor, pmod(doc_hash, n_minor_blocks)).otherwise(
            n_minor_blocks + pmod(doc_hash, n_main_blocks)
        ),
    )
    other_blocks = sequence(
        lit(0),
        when(is_minor, n_minor_blocks + n_main_blocks).otherwise(n_minor_blocks) - 1,
    )
    df = df.withColumn("other", explode(other_blocks))
    tiles = df.groupBy(
        "bucket",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    return tiles.agg(
        collect_list(
            struct("doc_id", "component", "block", "n_shingles", "sketch")
        ).alias("members")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, limit: int
) -> DataFrame:
    """Return rows holding either a candidate pair ``a, b`` or the ``bucket, doc_id`` of a deferred member.

    A document with more than ``limit`` candidates in a tile is deferred to the next iteration, as are its remaining
    candidates.
    """
    schema = pa.schema(dict.fromkeys(["a", "b", "bucket", "doc_id"], pa.int64()))

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            key_columns = (
                batch[name].to_pylist() for name in ("bucket", "low", "high")
            )
            for bucket, low, high, members in zip(*key_columns, batch["members"]):
                pending_ids = set()
                for src, candidates in _iter_tile_candidates(
                    members.values, low, high, similarity
                ):
                    rows.update(
                        (min(src, dst), max(src, dst), None, None)
                        for dst in candidates[:limit]
                    )
                    if len(candidates) > limit:
                        pending_ids.update([src], candidates[limit:])
                rows.update((None, None, bucket, doc_id) for doc_id in pending_ids)
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema)

    return tiles.mapInArrow(generate_candidates, from_arrow_schema(schema)).distinct()


def _iter_tile_candidates(
    members: pa.StructArray, low: int, high: int, similarity: SimilarityConfig
) -> Iterator[tuple[int, list[int]]]:
    """Yield document ids with their candidates from other components, pruned by sketch and sorted nearest first."""
    ids, groups, blocks, sizes, sketches = (
        column.to_numpy(zero_copy_only=False) for column in members.flatten()
    )
    sketches = [np.frombuffer(sketch, np.uint64) for sketch in sketches]
    widths = np.array([len(sketch) for sketch in sketches])

    @cache
    def fold_sketches(width: int) -> np.ndarray:
        return np.array(
            [
                (
                    fold_sketch(sketch, width)
                    if len(sketch) >= width
                    else np.zeros(width, np.uint64)
                )
                for sketch in sketches
            ]
        )

    others = np.flatnonzero(blocks == high)
    for i in np.flatnonzero(blocks == low):
        in_other_group = (
            groups[others] > groups[i] if low == high else groups[others] != groups[i]
        )
        candidates = others[
            in_other_group
            & similarity.allows(sizes[others] + sizes[i], abs(sizes[others] - sizes[i]))
        ]
        if not len(candidates):
            continue
        bits = fold_sketches(min(widths[i], widths[candidates].min()))
        hamming_distances = np.bitwise_count(bits[candidates] ^ bits[i]).sum(
            axis=1, dtype=np.int64
        )
        may_match = similarity.allows(sizes[candidates] + sizes[i], hamming_distances)
        ranked_ids = ids[
            candidates[may_match][
                np.lexsort((ids[candidates[may_match]], hamming_distances[may_match]))
            ]
        ]
        yield int(ids[i]), ranked_ids.tolist()


def _with_component(df: DataFrame, groups: DataFrame, id_col: str) -> DataFrame:
    """Add the ``component`` of the document in ``id_col``, defaulting to its own id if it has no links yet."""
    joined = df.join(groups.withColumnRenamed("node", id_col), id_col, "left")
    return joined.withColumn("component", coalesce("component", id_col))


def _merge_components(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components connected by new ``links``, traversing only the graph between the affected components."""
    for id_col in "ab":
        links = (
            _with_component(links, groups, id_col)
            .drop(id_col)
            .withColumnRenamed("component", id_col)
        )
    merged = connected_components(links)
    previous = groups.select(col("node").alias("member"), col("component").alias("old"))
    relabeled = _with_component(previous, merged, "old").select("member", "component")
    return materialize(
        merged.select("node", "component").union(relabeled).distinct(), "groups"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag at a similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        repartition_if_small(read_corpus(spark, data_dir)), SimilarityConfig(percent=85)
    )

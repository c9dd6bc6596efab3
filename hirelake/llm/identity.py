"""Row keys and surrogate ids for corpora with null or duplicate ids.

Merged crawls reuse ids, and retried loads duplicate rows. Keying on ``doc_id`` alone would conflate different texts
and cause skew by sending all rows with a frequent id to one task. Documents are therefore identified by id and text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import materialize


def row_key(*content_cols: str) -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``content_cols``."""
    return struct("doc_id", xxhash64(*content_cols).alias("content")).alias("row_key")


def assign_surrogate_ids(docs: DataFrame) -> DataFrame:
    """Pack each row into a ``doc`` struct, with a ``doc_id`` shared only by rows with the same id and text.

    Use this when an operation needs a single numeric key per document. Unique ids are preserved. Null or duplicate
    ids are replaced with a hash of id and text, and those rows are flagged with ``is_renumbered``.
    """
    packed = docs.select(col("doc_id").cast("long"), struct("*").alias("doc"))
    invalid_ids = materialize(
        packed.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL"),
        "unfit-ids",
    )
    if invalid_ids.isEmpty():
        return packed.withColumn("is_renumbered", lit(False))
    # All-null inputs hash to the seed, which could easily collide with a real id, so include the non-null count.
    is_invalid = isnotnull("count")
    surrogate_id = xxhash64("count", "doc_id", "doc.text")
    new_id = when(is_invalid, surrogate_id).otherwise(col("doc_id"))
    return lookup_join(packed, invalid_ids, ["doc_id"]).select(
        new_id.alias("doc_id"), "doc", is_invalid.alias("is_renumbered")
    )


def cap_duplicate_rows(df: DataFrame, copies: int = 1) -> DataFrame:
    """Return ``doc_id, doc`` from the output of ``assign_surrogate_ids``, with at most ``copies`` rows per id.

    If duplicates differ in their other columns, one is chosen deterministically and used for every copy.
    """
    representative = min_by("doc", xxhash64(col("doc").cast("string")))
    capped_copies = array_repeat(
        representative, least(count("*"), lit(copies)).cast("int")
    )
    groups = (
        df.filter("is_renumbered").groupBy("doc_id").agg(capped_copies.alias("docs"))
    )
    return (
        df.filter("NOT is_renumbered")
        .select("doc_id", "doc")
        .union(groups.select("doc_id", explode("docs")))
    )

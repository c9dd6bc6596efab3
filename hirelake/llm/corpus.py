"""Corpus table schemas and helpers shared by the corpus operators."""

import gc

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A table below this size per core is often a single row group, which would be processed by a single task.
SMALL_TABLE_BYTES_PER_CORE = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a dataset directory without transforming it."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table by its first column to parallelize CPU-heavy text work. Large tables are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(cores, df[0])
        if int(size_bytes) < cores * SMALL_TABLE_BYTES_PER_CORE
        else df
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, cast to long and string."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    return select_texts(docs).filter("doc_id IS NOT NULL")


def replace_text(doc: Column, text: Column, columns: list[str]) -> Column:
    """Replace ``text`` in a document struct with fields ``columns``, updating ``n_chars`` if present."""
    updated = doc.withField("text", text)
    return (
        updated.withField("n_chars", length(text).cast("long"))
        if "n_chars" in columns
        else updated
    )


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty tokens on ASCII whitespace. Null yields an empty array."""
    return array_remove(
        split(regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " "), " "), ""
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def merge_spans(spans: DataFrame, key: str = "doc_id") -> DataFrame:
    """Merge overlapping or adjacent ``key, start, end`` intervals into a sorted ``spans`` array per key."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
    runs = runs.withColumn("run", count_if("opens").over(window))
    merged = runs.groupBy(key, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(key).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def spans_or_empty() -> Column:
    """Return ``spans``, replacing nulls from an outer join with an empty array."""
    return coalesce("spans", array().cast("array<struct<start: long, end: long>>"))


def total_span_length(spans: Column) -> Column:
    """Sum the span lengths. The spans must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark deletes unused shuffle files. Its periodic GC only runs every 30 minutes."""
    gc.collect()
    spark._jvm.System.gc()

"""Posting version history with validity periods (SCD Type 2). Silver keeps only the latest version.

A promoted posting appears in nearly every upload, making it a hot key that must not be sorted in a single task.
Upload times are bucketed by quantile into equally sized slices, regardless of skew, and runs of identical content are
detected by digest within each slice. One-row slice summaries then provide each run's upload and version offsets and
whether it continues a run from the previous slice. Text columns are joined last, once per version.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_micros,
    when,
)

from hirelake.functions.text import fingerprint, hash128
from hirelake.plans.marts import publish
from hirelake.plans.silver import prepare_candidates, latest_values
from hirelake.sources.dataset import read_captures
from hirelake.sources.scratch import scratch_path

# A change in any of these columns starts a new version.
CONTENT_COLUMNS = ("title", "employer", "description", "location")

_POSTING_SLICE_KEY = ["external_job_id", "slice"]


def content_digest() -> Column:
    return fingerprint(*map(col, CONTENT_COLUMNS))


def build_history(captures: DataFrame) -> DataFrame:
    """Return one row per posting version from the captures of a single feed."""
    digest = hash128(
        *(part for name in CONTENT_COLUMNS for part in (isnull(name), col(name)))
    )
    uploads = latest_values(captures, digest, per=["_ingested_at"]).withColumnRenamed(
        "value", "digest"
    )
    bounds = slice_bounds(uploads)
    runs = _runs_within_slices(with_slice(uploads, bounds))
    runs_with_offsets = runs.join(
        _compute_slice_offsets(_summarize_slices(runs)), _POSTING_SLICE_KEY
    )
    first_upload_no = col("uploads_before") + col("start.upload_no")
    next_upload_no = coalesce(
        col("uploads_before") + col("next_run.upload_no"), "next_upload_no"
    )
    texts = with_slice(prepare_candidates(captures), bounds).select(
        "slice", digest.alias("digest"), *CONTENT_COLUMNS
    )
    versions = runs_with_offsets.filter("run_no > 1 OR NOT continues")
    return versions.join(
        texts.dropDuplicates(["slice", "digest"]), ["slice", "digest"]
    ).select(
        "external_job_id",
        (col("version_offset") + col("run_no")).cast("int").alias("version_no"),
        col("start.uploaded_at").alias("valid_from"),
        coalesce("next_run.uploaded_at", "next_uploaded_at").alias("valid_to"),
        (next_upload_no - first_upload_no).alias("upload_count"),
        *CONTENT_COLUMNS,
    )


def slice_bounds(uploads: DataFrame) -> list[float]:
    """Return time boundaries, in epoch microseconds, that split the uploads evenly across the shuffle partitions."""
    num_slices = int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / num_slices for i in range(num_slices)]
    quantiles = uploads.select(unix_micros("_ingested_at").alias("at")).approxQuantile(
        "at", probs, 0.1 / num_slices
    )
    return [-math.inf, *sorted(set(quantiles) or {0}), math.inf]


def with_slice(df: DataFrame, bounds: list[float]) -> DataFrame:
    with_micros = df.withColumn("at", unix_micros("_ingested_at"))
    bucketed = Bucketizer(splits=bounds, inputCol="at", outputCol="slice").transform(
        with_micros
    )
    # A nullable join key would add a not-null filter to one side, so the two sides could no longer share a scan.
    return bucketed.withColumn(
        "slice", coalesce(col("slice").cast("int"), lit(0))
    ).drop("at")


def _runs_within_slices(uploads: DataFrame) -> DataFrame:
    """Return each run's first upload, with its ``run_no``, ``start`` and the start of the slice's ``next_run``."""
    window = Window.partitionBy(*_POSTING_SLICE_KEY).orderBy("_ingested_at")
    numbered = uploads.withColumns(
        {
            "upload_no": row_number().over(window),
            "uploads": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "is_unchanged": col("digest").eqNullSafe(lag("digest").over(window)),
        }
    )
    start = struct(col("_ingested_at").alias("uploaded_at"), "upload_no")
    return numbered.filter("NOT is_unchanged").withColumns(
        {
            "start": start,
            "run_no": row_number().over(window),
            "next_run": lead(start).over(window),
        }
    )


def _summarize_slices(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*_POSTING_SLICE_KEY).agg(
        count("*").alias("runs"),
        F.max("uploads").alias("uploads"),
        min_by("digest", "run_no").alias("first_digest"),
        max_by("digest", "run_no").alias("last_digest"),
        F.min("start").alias("first_start"),
        F.min("next_run").alias("second_start"),
    )


def _compute_slice_offsets(summaries: DataFrame) -> DataFrame:
    """Compute each slice's upload and version offsets, and the start of the first version in a later slice."""
    posting_window = Window.partitionBy("external_job_id")
    cumulative_window = posting_window.orderBy("slice")
    later_slices_window = posting_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_offsets = summaries.withColumns(
        {
            "continues": col("first_digest").eqNullSafe(
                lag("last_digest").over(cumulative_window)
            ),
            "uploads_before": F.sum("uploads").over(cumulative_window) - col("uploads"),
        }
    )
    new_version_count = col("runs") - col("continues").cast("int")
    first_version_start = when(col("continues"), col("second_start")).otherwise(
        col("first_start")
    )
    next_upload_no = F.min(
        col("uploads_before") + first_version_start["upload_no"]
    ).over(later_slices_window)
    return with_offsets.select(
        *_POSTING_SLICE_KEY,
        "continues",
        "uploads_before",
        (F.sum(new_version_count).over(cumulative_window) - col("runs")).alias(
            "version_offset"
        ),
        F.min(first_version_start["uploaded_at"])
        .over(later_slices_window)
        .alias("next_uploaded_at"),
        coalesce(next_upload_no, F.sum("uploads").over(posting_window) + 1).alias(
            "next_upload_no"
        ),
    )


def posting_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the versions of every posting with their periods of validity.

    Each upload that changes the title, employer, description or location starts a new version, even if it reverts to
    earlier values. ``valid_to`` is null for the current version.
    """
    history = build_history(read_captures(spark, data_dir))
    return publish(
        "posting_history", history, output_dir or scratch_path(spark, "history")
    )

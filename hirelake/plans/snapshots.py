"""Tracking of snapshot files from the scrapers' staging folders through landing to Bronze.

A snapshot is identified by its platform and file name. Sizes and timestamps are not compared, because a landed
file is never overwritten.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    substr,
    substring_index,
    when,
)

from hirelake.functions.dates import date_in_path
from hirelake.operators.ranking import with_row_number
from hirelake.operators.rows import union_all
from hirelake.sources.dataset import read_captures, read_table
from hirelake.sources.feeds import FEEDS

SNAPSHOT_KEY = ["source_platform", "file_name"]
SNAPSHOT_PATH = r"\A[^/]+/[^/]*\.json\z"

# Root directories of the paths stored in a dataset's tables.
STAGING_ROOT = "/staging"
LANDING_ROOT = "/landing"


def relative_to(root: str, path_col: str) -> Column:
    """Return the path in ``path_col`` relative to ``root``, or null if it is not under ``root``."""
    return when(
        col(path_col).startswith(f"{root}/"), substr(path_col, lit(len(root) + 2))
    )


def as_snapshots(files: DataFrame, path: Column) -> DataFrame:
    """Keep rows whose relative ``path`` matches ``<platform>/<name>.json`` and add the snapshot key columns."""
    key_cols = {
        "source_platform": substring_index(path, "/", 1),
        "file_name": substring_index(path, "/", -1),
    }
    return files.filter(path.rlike(SNAPSHOT_PATH)).withColumns(key_cols)


def find_pending(staged: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the staged snapshots that have not landed, numbered by file name within each platform."""
    pending = staged.select(*SNAPSHOT_KEY, "size_bytes").join(
        landed, SNAPSHOT_KEY, "left_anti"
    )
    return with_row_number(
        pending, ["source_platform"], [col("file_name")], "upload_order"
    )


def trace_snapshots(
    staged: DataFrame, landed: DataFrame, ingested: DataFrame
) -> DataFrame:
    """Determine each snapshot's pipeline stage. ``ingested`` holds the capture ``count`` per snapshot."""
    stage_records = union_all(
        [
            staged.select(*SNAPSHOT_KEY, lit(True).alias("staged")),
            landed.select(*SNAPSHOT_KEY, lit(True).alias("landed")),
            ingested.select(*SNAPSHOT_KEY, "count"),
        ]
    )
    stage = (
        when(F.sum("count") > 0, "ingested")
        .when(count("landed") > 0, "landed")
        .otherwise("staged")
    )
    return stage_records.groupBy(*SNAPSHOT_KEY).agg(
        date_in_path(col("file_name")).alias("snapshot_date"),
        (count("staged") > 0).alias("is_staged"),
        stage.alias("stage"),
        coalesce(F.sum("count"), lit(0)).alias("capture_count"),
    )


def _read_stages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    ingested = read_captures(spark, data_dir, FEEDS).groupBy("source_file").count()
    return (
        as_snapshots(
            read_table(spark, data_dir, "staged_files"),
            relative_to(STAGING_ROOT, "staged_path"),
        ),
        as_snapshots(
            read_table(spark, data_dir, "landing_files"),
            relative_to(LANDING_ROOT, "source_file"),
        ),
        as_snapshots(ingested, relative_to(LANDING_ROOT, "source_file")),
    )


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged snapshots that still need uploading, so that none is copied twice or overwritten.

    Files are compared by platform and name only. ``upload_order`` numbers each platform's files by name.
    """
    staged, *uploaded = _read_stages(spark, data_dir)
    return find_pending(
        staged, union_all(snapshots.select(*SNAPSHOT_KEY) for snapshots in uploaded)
    )


def snapshot_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every snapshot in staging, landing or Bronze with its pipeline stage.

    ``stage`` is ``staged``, ``landed`` or, once Bronze has a capture from the file, ``ingested``. A file stuck
    at an earlier stage indicates a gap in the pipeline.
    """
    return trace_snapshots(*_read_stages(spark, data_dir))

"""Ingestion jobs for the snapshots archived as rows of a dataset's ``landing_files`` table.

These jobs restore the archived files to a scratch landing zone and run the regular ingestion on them. They show
what ingestion produces for a set of snapshots, and how it handles their arrival order, without modifying the
live Bronze tables.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from hirelake.functions.dates import utc_datetime
from hirelake.operators.rows import literal_rows, union_all
from hirelake.sources.bronze import Bronze
from hirelake.sources.feeds import NETWORK, PORTAL, Feed
from hirelake.sources.landing import archived_landing_zone
from hirelake.sources.scratch import scratch_path
from hirelake.streaming.ingest import infer_schemas, ingest, build_capture_validator


def ingest_archive(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    gate: Column | None = None,
    history_dir: str | None = None,
) -> Bronze:
    """Restore a dataset's archived snapshots for one feed and ingest them into a new Bronze table."""
    bronze = Bronze(spark, scratch_path(spark, "bronze"), feed, history_dir)
    ingest(
        archived_landing_zone(spark, data_dir, feed.platform).restore(),
        bronze,
        gate=gate,
    )
    return bronze


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the main source's snapshots into Bronze: one row per captured posting, with file lineage.

    Rows are not validated or deduplicated. Malformed files produce no rows and are quarantined.
    """
    return ingest_archive(spark, data_dir, PORTAL).read()


def second_source_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the second source's snapshots into Bronze, using their own schema, folder and checkpoint."""
    return ingest_archive(spark, data_dir, NETWORK).read()


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only valid captures, and count accepted and quarantined records by file and reject reason.

    A rejected capture's ``outcome`` is its first failed check: missing key, missing title, missing employer or
    unparseable date. A malformed file counts as one record.
    """
    bronze = ingest_archive(
        spark, data_dir, PORTAL, gate=build_capture_validator(PORTAL)
    )
    outcomes = bronze.read().select("source_file", lit("accepted").alias("outcome"))
    if bronze.quarantine.exists():
        outcomes = outcomes.union(
            bronze.quarantine.read().select("source_file", "reject_reason")
        )
    return outcomes.groupBy("source_file", "outcome").agg(
        count("*").alias("record_count")
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc_datetime(2026, 8, 31),
    split: datetime = utc_datetime(2026, 9, 3),
) -> DataFrame:
    """Ingest in four runs and report each file's run number and capture count.

    The runs receive, in order: uploads from ``start`` to ``split``, no new files, later uploads, and a backfill
    of files whose preserved modification times are before ``start``.
    """
    landing = archived_landing_zone(spark, data_dir, PORTAL.platform)
    bronze = Bronze(spark, scratch_path(spark, "bronze"), PORTAL)
    uploaded_at = col("file_modification_time")
    run_filters = [
        (uploaded_at >= start) & (uploaded_at < split),
        None,
        uploaded_at >= split,
        uploaded_at < start,
    ]
    runs = []
    for run_no, run_filter in enumerate(run_filters, start=1):
        if run_filter is not None:
            landing.restore(run_filter)
        runs.append(
            ingest(landing, bronze).select("source_file", lit(run_no).alias("run_no"))
        )
    return (
        union_all(runs)
        .groupBy("source_file", "run_no")
        .agg(count("*").alias("capture_count"))
    )


def schema_evolution_ingest(
    spark: SparkSession, data_dir: str, split: datetime = utc_datetime(2026, 9, 3)
) -> DataFrame:
    """Ingest uploads before and after ``split`` in two runs with schema evolution, and profile Bronze's fields.

    Returns one row per field, with the run that introduced it and its non-null and null counts in the final table.
    """
    landing = archived_landing_zone(spark, data_dir, PORTAL.platform)
    bronze = Bronze(spark, scratch_path(spark, "bronze"), PORTAL)
    uploaded_at = col("file_modification_time")
    first_runs: dict[str, int] = {}
    for run_no, run_filter in enumerate(
        [uploaded_at < split, uploaded_at >= split], start=1
    ):
        ingest(landing.restore(run_filter), bronze, evolve=True)
        first_runs = dict.fromkeys(bronze.field_types(), run_no) | first_runs

    columns = bronze.columns()
    fields = [
        {
            "pos": pos,
            "field_name": field,
            "is_documented": field in PORTAL.fields,
            "first_run": first_runs[field],
        }
        for pos, field in enumerate(columns)
        if field in first_runs
    ]
    null_checks = ", ".join(f"isnull(`{name}`)" for name in columns.values())
    grouped = (
        bronze.read()
        .selectExpr(f"posexplode(array({null_checks})) AS (pos, is_null)")
        .groupBy("pos")
    )
    counts = grouped.agg(
        count_if(~col("is_null")).alias("filled_rows"),
        count_if("is_null").alias("null_rows"),
    )
    field_metadata = literal_rows(
        spark,
        fields,
        "pos int, field_name string, is_documented boolean, first_run int",
    )
    return field_metadata.join(counts, "pos").drop("pos")


def landing_schema_inference(
    spark: SparkSession, data_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Infer the schema of each platform's landed snapshots and save it for ingestion.

    Returns one row per platform and top-level field, with the number of records that populate it. Mixed-type and
    all-null fields are typed as strings, and strings are never inferred as numbers or dates.
    """
    landing = archived_landing_zone(spark, data_dir).restore()
    return infer_schemas(landing, bronze_dir or scratch_path(spark, "bronze"))

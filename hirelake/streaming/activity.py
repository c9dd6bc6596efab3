"""Streaming metrics on scraper activity: ingestion volume and how long postings stay listed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    when,
)

from hirelake.plans.silver import POSTING_KEY
from hirelake.sources.feeds import FEEDS
from hirelake.sources.scratch import scratch_path
from hirelake.sources.store import IS_DELETED, KeyedTable
from hirelake.streaming.batches import process_available_batches, replay_captures

# A posting with no captures for longer than this is considered delisted.
SESSION_GAP_DAYS = 30

# Windows are partially aggregated before the shuffle, so a few state stores are enough for any cluster size.
MONITOR_STATE_PARTITIONS = 2


def monitor_ingestion(
    captures: DataFrame,
    state_dir: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    progress: str = "progress",
) -> KeyedTable:
    """Maintain capture and null counts per platform over sliding windows of upload time.

    There is no watermark, so backfills still update old windows. State stays small because it grows only with
    the time range covered, by one row per platform and slide interval.
    """
    metrics = KeyedTable(
        captures.sparkSession,
        f"{state_dir}/metrics",
        ["source_platform", "window_start"],
    )
    counts = captures.groupBy(
        "source_platform", F.window("_ingested_at", length, slide)
    ).agg(
        count("*").alias("capture_count"),
        count_if(isnull("external_job_id")).alias("null_key_count"),
        count_if(isnull("description")).alias("null_description_count"),
        F.max("_ingested_at").alias("latest_upload"),
    )
    windows = counts.selectExpr(
        "source_platform",
        "window.start AS window_start",
        "window.end AS window_end",
        *counts.columns[2:],
    )
    # Spark commits state only if the batch is consumed, so a replayed batch is merged again instead of skipped.
    # Its rows are running totals, so the merge is idempotent.
    process_available_batches(
        windows,
        f"{state_dir}/{progress}",
        lambda batch, _label: metrics.merge(batch),
        MONITOR_STATE_PARTITIONS,
    )
    return metrics


def follow_spells(
    captures: DataFrame,
    state_dir: str,
    gap_days: int = SESSION_GAP_DAYS,
    progress: str = "progress",
) -> KeyedTable:
    """Maintain each posting's listing sessions (spells). A late snapshot can extend a session or merge two."""
    sessions = KeyedTable(
        captures.sparkSession, f"{state_dir}/spells", [*POSTING_KEY, "spell_start"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        intervals = batch.groupBy(
            *POSTING_KEY, col("scraped_date").alias("spell_start")
        ).agg(
            F.max("scraped_date").alias("spell_end"),
            count("*").alias("capture_count"),
            lit(False).alias("is_stored"),
        )
        if sessions.exists():
            affected_sessions = sessions.read_matching(
                batch.select(*POSTING_KEY).distinct()
            )
            intervals = intervals.unionByName(
                affected_sessions.withColumn("is_stored", lit(True))
            )
        sessions.merge(_merge_sessions(intervals, gap_days), label)

    process_available_batches(
        captures.select(*POSTING_KEY, "scraped_date").dropna(),
        f"{state_dir}/{progress}",
        process_batch,
    )
    return sessions


def _merge_sessions(intervals: DataFrame, gap_days: int) -> DataFrame:
    """Merge intervals into sessions, emitting a tombstone for each stored session that now starts earlier.

    A posting has at most two intervals per calendar day, regardless of how often it was captured.
    """
    window = Window.partitionBy(*POSTING_KEY).orderBy("spell_start", "is_stored")
    listed_until = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        datediff("spell_start", listed_until) > gap_days, lit(True)
    )
    sessionized = intervals.withColumn(
        "opening", when(is_new_session, col("spell_start"))
    )
    sessionized = sessionized.withColumn("joined_start", F.max("opening").over(window))

    stored_start = when(col("is_stored"), col("spell_start"))
    starts = array_distinct(array_compact(array("joined_start", stored_start)))
    is_current_start = col("spell_start") == col("joined_start")
    return (
        sessionized.withColumn("spell_start", explode(starts))
        .groupBy(*POSTING_KEY, "spell_start")
        .agg(
            F.max("spell_end").alias("spell_end"),
            F.sum("capture_count").alias("capture_count"),
            (~bool_or(is_current_start)).alias(IS_DELETED),
        )
    )


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and data quality metrics for both sources in one-day windows that slide every six hours.

    Returns one row per source and upload-time window, counting all captures and those with a null key or description.
    """
    return monitor_ingestion(
        replay_captures(spark, data_dir, FEEDS), scratch_path(spark, "monitor")
    ).read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze and return every posting's listing sessions (spells), including open ones.

    A session ends after more than 30 days without a capture, so a second session means the posting was relisted.
    """
    return (
        follow_spells(replay_captures(spark, data_dir), scratch_path(spark, "spells"))
        .read()
        .drop("source_platform")
    )

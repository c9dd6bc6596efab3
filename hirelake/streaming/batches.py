"""Helpers for micro-batch processing and for reading Bronze as a stream."""

import math
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.rows import union_all
from hirelake.session import temporary_setting
from hirelake.sources.bronze import Bronze
from hirelake.sources.feeds import PORTAL, Feed
from hirelake.sources.files import Folder
from hirelake.sources.scratch import scratch_path

# Maximum Parquet files per batch when streaming Bronze, and the approximate number of batches in a replay.
BRONZE_FILES_PER_BATCH = 10_000
REPLAY_BATCHES = 3

# Maximum rows per file when a table has to be split, so that each batch is read by many tasks in parallel.
_ROWS_PER_SPLIT = 40_000

# Unless this is set, Spark uses one task per file to list a batch's files.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, str], object],
    state_partitions: int | None = None,
) -> None:
    """Pass each micro-batch available since the last run to ``batch_handler``, then stop.

    Each batch has an idempotency label, ``<stream id>.<batch id>``. After a failure, Spark replays the same rows
    with the same label, and tables skip labels they have already committed. For a streaming aggregation, set
    ``state_partitions``; each batch then contains the updated groups.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_handler(
            batch,
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}.{batch_id}",
        )

    listing_tasks = (
        spark.conf.get(_LISTING_TASKS, None) or spark.sparkContext.defaultParallelism
    )
    with temporary_setting(spark, _LISTING_TASKS, listing_tasks):
        if state_partitions is None:
            writer = stream.writeStream
        else:
            writer = _with_shuffle_partitions(
                stream, state_partitions
            ).writeStream.outputMode("update")
        writer = writer.foreachBatch(process_batch).trigger(availableNow=True)
        writer.start(checkpointLocation=checkpoint_dir).awaitTermination()


def _with_shuffle_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Set the stream's shuffle partitions in an isolated session, so queries on other threads are unaffected."""
    spark = stream.sparkSession
    view_name = f"stream_{uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": num_partitions}
    ).items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(f"global_temp.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_captures(tables: Sequence[Bronze]) -> DataFrame:
    """Read the Bronze tables maintained by ingestion as a single stream of canonical captures.

    A job that reuses its checkpoint directory receives only the rows ingested since its last run.
    """
    for bronze in tables:
        # A stream must have the same sources in every run, even if it first runs before any ingestion.
        bronze.create()
    return union_all(
        bronze.feed.canonical(bronze.stream(BRONZE_FILES_PER_BATCH))
        for bronze in tables
    )


def streams_by_feed(tables: Sequence[Bronze], state_dir: str) -> dict[str, DataFrame]:
    """Return one stream per Bronze table, keyed by checkpoint directory name, so feeds can be added or omitted.

    If ``state_dir`` already has a combined checkpoint for all feeds, keep using it to avoid double-counting captures.
    """
    if Folder(tables[0].spark, state_dir).holds("progress"):
        return {"progress": stream_captures(tables)}
    return {
        f"progress-{bronze.feed.platform}": stream_captures([bronze])
        for bronze in tables
    }


def replay_captures(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = (PORTAL,),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a dataset's Bronze history as a single stream of canonical captures, in about ``num_batches`` batches."""
    return union_all(
        feed.canonical(_replay_bronze(Bronze(spark, data_dir, feed), num_batches))
        for feed in feeds
    )


def _replay_bronze(bronze: Bronze, num_batches: int) -> DataFrame:
    """Stream a table in place, or split it first if it has too few files, since batches consist of whole files."""
    df = bronze.read()
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        replay_dir = scratch_path(bronze.spark, "replay")
        writer = df.write.option(
            "maxRecordsPerFile",
            min(math.ceil(df.count() / num_batches), _ROWS_PER_SPLIT),
        )
        writer.parquet(f"{replay_dir}/{bronze.feed.bronze_name}.parquet")
        bronze = Bronze(bronze.spark, replay_dir, bronze.feed)
        num_files = len(bronze.read().inputFiles())
    return bronze.stream(math.ceil(num_files / num_batches))

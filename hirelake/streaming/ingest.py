"""Exactly-once ingestion of snapshot files from the landing zone into Bronze."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, inline, isnull, lit, when

from hirelake.functions.dates import parse_posted_date
from hirelake.operators.rows import union_all, with_pushdown_barrier
from hirelake.session import temporary_setting
from hirelake.sources.bronze import Bronze
from hirelake.sources.feeds import FEEDS, LINEAGE, Feed
from hirelake.sources.landing import FILES_PER_BATCH, LandingZone, RestoredLandingZone
from hirelake.sources.scratch import materialize
from hirelake.sources.snapshots import UNTYPED, as_written, field_profile, parse_records
from hirelake.sources.store import Commit
from hirelake.streaming.batches import process_available_batches

BROKEN_FILE = "broken_file"

# Spark's default file open cost is 4 MB, which would start a task for every 32 small snapshots.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_SNAPSHOT_OPEN_COST = 32 << 10


def ingest(
    landing: LandingZone,
    bronze: Bronze,
    *,
    gate: Column | None = None,
    evolve: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the platform's new snapshots to Bronze in one triggered run and return the appended rows.

    Captures are ingested as is, including duplicates and null keys. Malformed files are quarantined with their
    raw text. Captures are quarantined if the ``gate`` expression returns a reject reason. With ``evolve``, new
    JSON fields become new columns; otherwise, only the fields in the saved schema are read.
    """
    if not 0 < files_per_batch <= FILES_PER_BATCH:
        raise ValueError(f"A batch has from 1 to {FILES_PER_BATCH} files.")
    bronze.create()
    prior_commits = bronze.captures.commits()

    def ingest_new_files(zone: LandingZone, checkpoint_dir: str) -> None:
        def process_batch(batch: DataFrame, label: str) -> None:
            snapshots = zone.snapshots(batch)
            with _cached(snapshots) if evolve else nullcontext():
                _ingest_batch(snapshots, label, bronze, gate, evolve)

        files = zone.stream(bronze.feed.platform, files_per_batch)
        with temporary_setting(
            zone.spark,
            _OPEN_COST,
            zone.spark.conf.get(_OPEN_COST, None) or _SNAPSHOT_OPEN_COST,
        ):
            process_available_batches(files, checkpoint_dir, process_batch)

    ingest_new_files(landing, bronze.progress_dir)
    if (hidden := landing.hidden_snapshots()) is not None:
        # The file stream source skips hidden files, so ingest renamed copies of them.
        feed_df = hidden.filter(hidden.source_platform == bronze.feed.platform)
        work_dir = f"{bronze.progress_dir}-hidden"
        ingest_new_files(
            RestoredLandingZone(feed_df, f"{work_dir}/copies").restore(),
            f"{work_dir}/progress",
        )
    return _read_appended_since(bronze, prior_commits)


def build_capture_validator(feed: Feed) -> Column:
    """Build an expression for a capture's first reject reason, checking the fields Silver needs that the feed maps."""
    checks = {
        "missing_key": ("external_job_id", feed.text("external_job_id")),
        "missing_title": ("title", feed.text("title")),
        "missing_employer": ("employer", feed.text("employer")),
        "bad_date": ("posted_date", parse_posted_date(feed.text("posted_date"))),
    }
    return coalesce(
        *(
            when(value.isNull(), reason)
            for reason, (column, value) in checks.items()
            if column in feed.mapping
        )
    )


def infer_schemas(
    landing: LandingZone, bronze_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Profile the fields of all landed snapshots and save each feed's inferred schema to its Bronze table."""
    files = [
        df
        for df in (landing.snapshots(landing.files()), landing.hidden_snapshots())
        if df is not None
    ]
    profile = materialize(field_profile(union_all(files)), "field-profile")
    for feed in feeds:
        Bronze(landing.spark, bronze_dir, feed).widen(
            profile.filter(col("source_platform") == feed.platform)
        )
    return profile.replace(UNTYPED, "string", "data_type")


def _ingest_batch(
    files: DataFrame, label: str, bronze: Bronze, gate: Column | None, evolve: bool
) -> None:
    """Parse a batch of files once and append each row to the captures table or the quarantine table."""
    if evolve:
        bronze.widen(field_profile(files))
    schema = bronze.schema()
    columns = bronze.columns()
    parsed = with_pushdown_barrier(
        files, "records", parse_records(col("content"), list(columns))
    )
    parsed = parsed.withColumn(
        "file_text", when(isnull("records"), col("content"))
    ).drop("content")
    if (
        ingested := bronze.files_from_elsewhere(stream_id=label.split(".")[0])
    ) is not None:
        parsed = parsed.join(
            _find_duplicate_paths(files, ingested), "source_file", "left_anti"
        )
    with _cached(parsed) as new_df:
        records = new_df.select(inline("records"), *LINEAGE.names).toDF(
            *columns.values(), *LINEAGE.names
        )
        captures = records.selectExpr(
            *map(as_written, columns.values()), *LINEAGE.names
        )
        validated = captures.withColumn(
            "reject_reason", lit(None).cast("string") if gate is None else gate
        )
        corrupt = (
            new_df.filter("file_text IS NOT NULL")
            .drop("records")
            .withColumn("reject_reason", lit(BROKEN_FILE))
        )
        rejected = union_all([validated.filter("reject_reason IS NOT NULL"), corrupt])
        accepted = validated.filter("reject_reason IS NULL").to(schema)
        # Snapshots are small. Without rebalancing, Bronze would get a tiny file for every few dozen of them.
        bronze.quarantine.append(rejected.hint("rebalance"), label)
        bronze.captures.append(accepted.hint("rebalance"), label)


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of a ``with`` block, so its source files are read only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _find_duplicate_paths(batch: DataFrame, ingested: DataFrame) -> DataFrame:
    """Find already ingested paths. Both broadcasts are bounded by ``files_per_batch``, regardless of history size."""
    return broadcast(
        ingested.join(
            broadcast(batch.select("source_file")), "source_file", "left_semi"
        ).distinct()
    )


def _read_appended_since(bronze: Bronze, prior_commits: Sequence[Commit]) -> DataFrame:
    new_commits = bronze.captures.commits()[len(prior_commits) :]
    return (
        bronze.captures.read_commits(new_commits)
        if new_commits
        else bronze.captures.read().limit(0)
    )

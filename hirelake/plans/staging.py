"""Source contract validation and upload of the files in the scrapers' staging folder."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    length,
    lit,
    map_keys,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from hirelake.functions.dates import date_in_path
from hirelake.operators.rows import union_all, with_pushdown_barrier
from hirelake.plans.snapshots import (
    LANDING_ROOT,
    SNAPSHOT_KEY,
    SNAPSHOT_PATH,
    STAGING_ROOT,
    as_snapshots,
    find_pending,
    relative_to,
)
from hirelake.sources.dataset import read_captures, read_table
from hirelake.sources.feeds import FEEDS, Feed
from hirelake.sources.landing import LandingZone
from hirelake.sources.scratch import scratch_path
from hirelake.sources.snapshots import is_array, parse_fields
from hirelake.sources.transfer import is_plain_path, with_content, write_files

logger = logging.getLogger(__name__)


def upload_pending(
    staging: LandingZone,
    landing: LandingZone,
    dry_run: bool = False,
    ingested: DataFrame | None = None,
) -> DataFrame:
    """Copy pending snapshots to the landing zone, byte for byte on the executors, and return their listing.

    Only names are compared, and a landed file is never overwritten. ``ingested`` lists additional snapshots to treat
    as landed, for when the landing folder is purged periodically.
    """
    staged, landed = (
        as_snapshots(zone.listing(), col("path")) for zone in (staging, landing)
    )
    pending = find_pending(
        staged, landed if ingested is None else union_all([landed, ingested])
    )
    if not dry_run:
        write_files(_with_path(pending), landing.root, source_root=staging.root)
    logger.info(
        "%s %d files to %s",
        "Would copy" if dry_run else "Copied",
        pending.count(),
        landing.root,
    )
    return pending


def check_staging(staging: LandingZone, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the ``violations`` of every staged file, keyed by relative ``path``. Only snapshot files are read."""
    files = staging.listing().select("path")
    is_snapshot = col("path").rlike(SNAPSHOT_PATH)
    snapshots = with_content(files.filter(is_snapshot), staging.root)
    return check_files(union_all([snapshots, files.filter(~is_snapshot)]), feeds)


def check_files(files: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate files against the source contract, replacing ``content`` with ``violations`` and ``record_count``.

    A snapshot must be at ``<platform>/<name>.json`` for a known platform, have a date in its name, and be one JSON
    array of objects. The union of their fields must equal the documented fields, and every record must have a key.
    """
    path = col("path")
    content = col("content").cast("string")
    records = col("records")
    platform = substring_index(path, "/", 1)
    is_snapshot = path.rlike(SNAPSHOT_PATH).eqNullSafe(True)
    expected_fields = coalesce(
        *(when(platform == feed.platform, lit(list(feed.fields))) for feed in feeds)
    )
    key_field = coalesce(
        *(
            when(platform == feed.platform, feed.mapping["external_job_id"])
            for feed in feeds
        )
    )
    actual_fields = flatten(transform(records, lambda record: map_keys(record)))
    checks = {
        "unknown_source": key_field.isNull(),
        "undated": date_in_path(substring_index(path, "/", -1)).isNull(),
        "not_array": records.isNull(),
        "extra_field": size(array_except(actual_fields, expected_fields)) > 0,
        "absent_field": (size(records) > 0)
        & (size(array_except(expected_fields, actual_fields)) > 0),
        "missing_key": key_field.isNotNull()
        & exists(records, lambda record: record[key_field].isNull()),
    }
    violations = array_compact(
        array(*(when(is_violated, name) for name, is_violated in checks.items()))
    )
    parsed = with_pushdown_barrier(
        files, "records", when(is_snapshot & is_array(content), parse_fields(content))
    )
    report_cols = {
        "violations": when(is_snapshot, violations).otherwise(lit(["bad_path"])),
        "record_count": array_size(records).cast("long"),
    }
    return parsed.withColumns(report_cols).drop("content", "records")


def _with_path(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("path", concat_ws("/", *SNAPSHOT_KEY))


def _restore_staging(
    spark: SparkSession, data_dir: str
) -> tuple[LandingZone, DataFrame]:
    """Write a dataset's ``staged_contents`` to a scratch folder. Return it and the rows skipped for invalid paths."""
    files = read_table(spark, data_dir, "staged_contents").withColumn(
        "path", relative_to(STAGING_ROOT, "staged_path")
    )
    staging = LandingZone(spark, scratch_path(spark, "staging"))
    is_valid_path = is_plain_path(col("path")).eqNullSafe(True)
    write_files(files.filter(is_valid_path), staging.root)
    return staging, files.filter(~is_valid_path)


def snapshot_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload a dataset's staged files to a copy of its landing folder and report the outcome.

    Returns one row per staged snapshot, ``copied`` or ``skipped``, with the size and SHA-256 of the landed file.
    Both are null for a snapshot that was ingested and has since been purged from the landing folder.
    """
    (staging, _), landing = _restore_staging(spark, data_dir), LandingZone(
        spark, scratch_path(spark, "landing")
    )
    landed_path = relative_to(LANDING_ROOT, "source_file")
    landed = _with_path(
        as_snapshots(read_table(spark, data_dir, "landing_files"), landed_path)
    )
    write_files(landed.filter(is_plain_path(col("path"))), landing.root)
    ingested = as_snapshots(
        read_captures(spark, data_dir, FEEDS).select("source_file").distinct(),
        landed_path,
    )
    copied = upload_pending(staging, landing, ingested=ingested).select(
        *SNAPSHOT_KEY, lit("copied").alias("outcome")
    )

    staged = as_snapshots(staging.listing(), col("path")).join(
        copied, SNAPSHOT_KEY, "left"
    )
    return with_content(staged.fillna({"outcome": "skipped"}), landing.root).select(
        *SNAPSHOT_KEY,
        "outcome",
        length("content").cast("long").alias("landed_bytes"),
        sha2("content", 256).alias("landed_sha256"),
    )


def source_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source contract violations of each staged file. No files are modified or blocked."""
    staging, invalid_path_files = _restore_staging(spark, data_dir)
    checked = check_staging(staging).withColumn(
        "staged_path", concat(lit(f"{STAGING_ROOT}/"), "path")
    )
    return checked.unionByName(check_files(invalid_path_files)).select(
        "staged_path", "violations", "record_count"
    )

"""Source freshness and data drift monitoring."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    log,
    unix_date,
    when,
)

from hirelake.functions import dates
from hirelake.operators.joins import with_group_totals
from hirelake.operators.rows import union_all
from hirelake.plans.silver import read_silver
from hirelake.sources.dataset import read_bronze, read_captures
from hirelake.sources.feeds import FEEDS

logger = logging.getLogger(__name__)

# Freshness thresholds for a daily source: warn when it is late, error when it has missed two runs.
WARN_AFTER_HOURS = 26
ERROR_AFTER_HOURS = 50

# Flag drift when a weekly fault rate differs from its trailing baseline by more than this many percentage points.
DRIFT_POINTS = 10
BASELINE_WEEKS = 4


class StaleSourceError(RuntimeError):
    """Raised when a source has no uploads within the freshness error threshold."""


def check_freshness(
    bronze_by_platform: Mapping[str, DataFrame], clocks: Sequence[datetime]
) -> DataFrame:
    """Check the age of each platform's latest upload at each given time. An empty table gets ``error`` status."""
    latest_uploads = union_all(
        bronze.agg(
            lit(platform).alias("source_platform"),
            F.max("file_modification_time").alias("latest_upload"),
        )
        for platform, bronze in bronze_by_platform.items()
    )
    checks = latest_uploads.select(
        "source_platform",
        explode(lit(list(clocks))).alias("checked_at"),
        "latest_upload",
    )
    age = dates.seconds_between(col("latest_upload"), col("checked_at"))
    status = when(age <= WARN_AFTER_HOURS * 3600, "pass").when(
        age <= ERROR_AFTER_HOURS * 3600, "warn"
    )
    return checks.withColumns({"age_seconds": age, "status": status.otherwise("error")})


def raise_on_stale_sources(freshness: DataFrame) -> None:
    """Log the warnings in a freshness report and raise ``StaleSourceError`` if it contains errors."""
    errors = []
    for source in freshness.filter("status <> 'pass'").collect():
        message = f"{source.source_platform} is stale: its last upload was {source.age_seconds} seconds ago"
        if source.status == "warn":
            logger.warning("%s", message)
        else:
            errors.append(
                message
                if source.latest_upload
                else f"{source.source_platform} has no uploads"
            )
    if errors:
        raise StaleSourceError("; ".join(errors))


def find_stale_periods(captures: DataFrame) -> DataFrame:
    """Find gaps between a platform's uploads that exceed the warning threshold.

    Uploads are grouped into time buckets too short to contain such a gap, so only each bucket's first and last
    upload need sorting: about one row per day, regardless of upload volume.
    """
    bucket = dates.epoch_period_index(
        col("_ingested_at"), WARN_AFTER_HOURS * dates.MICROS_PER_HOUR
    )
    bucket_bounds = captures.groupBy("source_platform", bucket.alias("period")).agg(
        F.min("_ingested_at").alias("next_upload"),
        F.max("_ingested_at").alias("final_upload"),
    )
    previous_upload = lag("final_upload").over(
        Window.partitionBy("source_platform").orderBy("period")
    )
    gaps = bucket_bounds.select(
        "source_platform", previous_upload.alias("last_upload"), "next_upload"
    )
    start = col("last_upload")
    end = col("next_upload")
    warn_at = dates.add_hours(start, WARN_AFTER_HOURS)
    error_at = dates.add_hours(start, ERROR_AFTER_HOURS)
    return gaps.filter(end > warn_at).withColumns(
        {
            "gap_seconds": dates.seconds_between(start, end),
            "warn_at": warn_at,
            "error_at": when(end > error_at, error_at),
            "status": when(end > error_at, "error").otherwise("warn"),
        }
    )


def weekly_fault_rates(captures: DataFrame) -> DataFrame:
    """Compute fault rates per capture week and metric, and compare them with the preceding calendar weeks."""
    column_by_metric = {
        "null_key": "external_job_id",
        "null_title": "title",
        "null_employer": "employer",
        "null_description": "description",
        "bad_date": "posted_date",
    }
    fault_counts = [
        count_if(isnull(column)).alias(metric)
        for metric, column in column_by_metric.items()
    ]
    weekly_counts = (
        captures.groupBy(dates.week_start(col("scraped_date")).alias("week_start"))
        .agg(count("*").alias("capture_count"), *fault_counts)
        .filter("week_start IS NOT NULL")
        .unpivot(
            ["week_start", "capture_count"],
            list(column_by_metric),
            "metric",
            "fault_count",
        )
    )
    baseline_window = (
        Window.partitionBy("metric")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    with_baseline = weekly_counts.withColumns(
        {
            "past_faults": F.sum("fault_count").over(baseline_window),
            "past_captures": F.sum("capture_count").over(baseline_window),
        }
    )
    difference = F.abs(
        _multiply_exact("fault_count", "past_captures")
        - _multiply_exact("past_faults", "capture_count")
    )
    is_drift = (
        difference * 100
        > _multiply_exact("capture_count", "past_captures") * DRIFT_POINTS
    )
    return with_baseline.select(
        "week_start",
        "metric",
        "fault_count",
        "capture_count",
        (col("fault_count") / col("capture_count")).alias("fault_rate"),
        (col("past_faults") / col("past_captures")).alias("baseline_rate"),
        coalesce(is_drift, lit(False)).alias("is_drift"),
    )


def _multiply_exact(left: str, right: str) -> Column:
    """Multiply two columns as decimals. Cross-multiplying compares fractions exactly but can overflow 64 bits."""
    return col(left).cast("decimal(18, 0)") * col(right).cast("decimal(18, 0)")


def monthly_stability(silver: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's population stability index (PSI) between consecutive capture months.

    Counts use additive smoothing of 0.5, so the index stays finite when a value is absent in one month.
    """
    group_keys = ["column_name", "month_start"]
    counts = (
        silver.filter("scraped_date IS NOT NULL")
        .withColumn("month_start", dates.month_start(col("scraped_date")))
        .unpivot("month_start", list(columns), "column_name", "value")
        .groupBy(*group_keys, "value")
        .count()
    )

    def count_at_lag(lag_months: int) -> Column:
        return F.sum(when(col("age") == lag_months, col("count")).otherwise(0))

    paired_counts = (
        counts.withColumn("age", explode(lit([0, 1])))
        .groupBy(
            "column_name",
            add_months("month_start", "age").alias("month_start"),
            "value",
        )
        .agg(count_at_lag(0).alias("current"), count_at_lag(1).alias("previous"))
    )
    with_totals = with_group_totals(
        paired_counts,
        group_keys,
        F.sum("current").alias("posting_count"),
        F.sum("previous").alias("previous_count"),
        count("*").alias("value_count"),
    ).filter("posting_count > 0 AND previous_count > 0")
    share = (col("current") + 0.5) / (col("posting_count") + 0.5 * col("value_count"))
    previous_share = (col("previous") + 0.5) / (
        col("previous_count") + 0.5 * col("value_count")
    )
    psi = F.sum((share - previous_share) * log(share / previous_share))
    return with_totals.groupBy(*group_keys, "posting_count", "value_count").agg(
        psi.alias("stability_index")
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[datetime] = (
        dates.utc_datetime(2026, 8, 31, 3),
        dates.utc_datetime(2026, 9, 1, 3),
        dates.utc_datetime(2026, 9, 2, 3),
    ),
) -> DataFrame:
    """Report the freshness of each source's latest upload at the given run times.

    One row per source and time, with status ``pass``, ``warn`` or ``error``. A source without uploads gets ``error``.
    """
    return check_freshness(
        {feed.platform: read_bronze(spark, data_dir, feed) for feed in FEEDS}, clocks
    )


def staleness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report past periods in which a source was stale.

    One row per pair of consecutive uploads more than 26 hours apart, with the warning and error start times.
    """
    return find_stale_periods(read_captures(spark, data_dir, FEEDS))


def quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly fault rates of raw captures, flagging weeks in which a scraper broke or recovered.

    One row per capture week and metric. A week is flagged if its rate differs by more than ``DRIFT_POINTS``
    percentage points from the rate over the preceding ``BASELINE_WEEKS`` weeks.
    """
    return weekly_fault_rates(read_captures(spark, data_dir))


def distribution_drift(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("job_category", "language_guess", "origin_site"),
) -> DataFrame:
    """Report month-over-month drift in the distribution of categories, languages and origin sites.

    One row per column and capture month that follows a month with postings. An unchanged distribution has index 0.
    """
    return monthly_stability(read_silver(spark, data_dir), columns)

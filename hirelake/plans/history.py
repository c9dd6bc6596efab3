"""Historical reports over Bronze captures, which Silver reduces to the latest record per posting.

Captures can be heavily skewed toward promoted postings. Every report here first reduces captures to at most
one row per posting and day or month, so per-posting window partitions are bounded by the date range.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    product,
    sequence,
    struct,
    unix_date,
    when,
)

from hirelake.functions.dates import month_start, shift_month, utc_datetime, to_utc_date
from hirelake.functions.language import DANISH
from hirelake.functions.titles import CATEGORIES, is_relevant
from hirelake.operators.ranking import first_per_key
from hirelake.operators.rows import build_dimension_grid, union_all
from hirelake.plans.silver import (
    prepare_candidates,
    enrich_postings,
    latest_titles,
    categorize_candidates,
    deduplicate_candidates,
)
from hirelake.plans.versions import content_digest
from hirelake.sources.dataset import read_captures
from hirelake.sources.scratch import materialize


def measure_lifetimes(captures: DataFrame) -> DataFrame:
    """Aggregate daily capture counts into one row of lifetime metrics per posting."""
    daily_counts = (
        captures.filter("external_job_id IS NOT NULL")
        .groupBy("external_job_id", "scraped_date")
        .agg(
            count("*").alias("captures"),
            count_distinct("source_file").alias("snapshots"),
        )
    )
    previous_day = lag("scraped_date").over(
        Window.partitionBy("external_job_id").orderBy("scraped_date")
    )
    return (
        daily_counts.withColumn("gap", datediff("scraped_date", previous_day))
        .groupBy("external_job_id")
        .agg(
            F.sum("captures").alias("capture_count"),
            F.sum("snapshots").alias("snapshot_count"),
            F.min("scraped_date").alias("first_seen"),
            F.max("scraped_date").alias("last_seen"),
            (datediff(F.max("scraped_date"), F.min("scraped_date")) + 1).alias(
                "days_listed"
            ),
            count("scraped_date").cast("int").alias("days_seen"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def _get_capture_date_ranges(captures: DataFrame) -> DataFrame:
    """Return each relevant posting's current category and its ``first`` and ``last`` capture dates."""
    date_ranges = captures.groupBy("external_job_id").agg(
        F.min("scraped_date").alias("first"), F.max("scraped_date").alias("last")
    )
    categories = latest_titles(captures).select("external_job_id", "job_category")
    return categories.dropna().join(date_ranges.dropna(), "external_job_id")


def count_open_postings(captures: DataFrame) -> DataFrame:
    """Count open postings per day as a running sum of openings and closings, to avoid exploding postings by day."""
    events = _get_capture_date_ranges(captures).unpivot(
        "job_category", ["first", "last"], "event", "calendar_day"
    )
    daily_counts = events.groupBy("calendar_day", "job_category").agg(
        count_if(col("event") == "first").alias("opened_count"),
        count_if(col("event") == "last").alias("closed_count"),
    )
    daily_counts = materialize(daily_counts, "daily-events")
    days = sequence(F.min(unix_date("calendar_day")), F.max(unix_date("calendar_day")))
    date_spine = (
        daily_counts.agg(
            days.alias("days"), collect_set("job_category").alias("categories")
        )
        .select(explode("days").alias("day"), "categories")
        .select(
            date_from_unix_date("day").alias("calendar_day"),
            explode("categories").alias("job_category"),
        )
    )
    running_window = Window.partitionBy("job_category").orderBy("calendar_day")
    open_count = F.sum(col("opened_count") - col("closed_count")).over(
        running_window
    ) + col("closed_count")
    return (
        date_spine.join(daily_counts, ["calendar_day", "job_category"], "left")
        .fillna(0)
        .select(
            "calendar_day",
            "job_category",
            open_count.alias("open_count"),
            "opened_count",
            "closed_count",
        )
    )


def estimate_survival(captures: DataFrame, closed_before: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of postings listed longer than ``days_listed``, per category.

    Only postings last seen before ``closed_before`` count as closed, so observation ends the day before that date.
    Other postings are right-censored on that day, or excluded if they were first seen after it.
    """
    observation_end = least("last", date_sub(lit(closed_before), 1))
    durations = (
        _get_capture_date_ranges(captures)
        .filter(col("first") < closed_before)
        .groupBy(
            "job_category",
            (datediff(observation_end, "first") + 1).alias("days_listed"),
        )
        .agg(
            count("*").alias("postings"),
            count_if(col("last") < closed_before).alias("closed_count"),
        )
    )
    by_category = Window.partitionBy("job_category")
    survival = product(1 - col("closed_count") / col("listed_count")).over(
        by_category.orderBy("days_listed")
    )
    return durations.withColumn(
        "listed_count", F.sum("postings").over(by_category.orderBy(desc("days_listed")))
    ).select(
        "job_category",
        "days_listed",
        "listed_count",
        "closed_count",
        survival.alias("surviving_share"),
    )


def find_lost_descriptions(captures: DataFrame) -> DataFrame:
    """Find Silver postings whose description is missing or under half the length of their longest captured one."""
    lengths = prepare_candidates(captures).selectExpr(
        "external_job_id",
        "description_length AS fullest_length",
        "source_file AS fullest_file",
    )
    longest = first_per_key(
        lengths, ["external_job_id"], [desc("fullest_length"), desc("fullest_file")]
    )
    relevant = (
        latest_titles(captures)
        .filter("job_category IS NOT NULL")
        .fillna({"description_length": 0})
    )
    postings = relevant.select(
        "external_job_id", "title", "description_length", "source_file"
    )
    return postings.join(longest, "external_job_id").filter(
        "description_length < fullest_length / 2"
    )


def audit_late_snapshots(captures: DataFrame) -> DataFrame:
    """Find postings for which deduplication selects a record from an older snapshot than their newest capture.

    Records from different capture dates come from different files, so upload time, description length and file
    are enough to rank them, and a digest can replace their full text.
    """
    recency_columns = ["_ingested_at", "description_length", "source_file"]
    daily_captures = deduplicate_candidates(
        prepare_candidates(captures), per=["scraped_date"]
    ).select(
        "external_job_id",
        struct(*recency_columns).alias("recency"),
        struct("scraped_date", "title", content_digest().alias("digest")).alias(
            "capture"
        ),
    )
    postings = daily_captures.groupBy("external_job_id").agg(
        max_by("capture", "recency").alias("winner"), F.max("capture").alias("newest")
    )
    return postings.filter("winner.scraped_date < newest.scraped_date").select(
        "external_job_id",
        col("winner.scraped_date").alias("winning_scraped_date"),
        col("newest.scraped_date").alias("newest_scraped_date"),
        datediff("newest.scraped_date", "winner.scraped_date").alias("days_behind"),
        (col("winner.digest") != col("newest.digest")).alias("content_differs"),
        (is_relevant(col("newest.title")) & ~is_relevant(col("winner.title"))).alias(
            "hidden_from_silver"
        ),
    )


def backfill_feed(captures: DataFrame, first_month: date, months: int) -> DataFrame:
    """Compute point-in-time feed counts at the start of each month in a single pass over Bronze.

    A posting's latest record in each upload month is valid from the next cutoff until a later record supersedes it.
    """
    cutoffs = [shift_month(first_month, offset) for offset in range(months)]
    last_cutoff = cutoffs[-1]
    valid_from = greatest(
        add_months(month_start(to_utc_date(col("_ingested_at"))), 1), lit(cutoffs[0])
    )
    uploaded = captures.filter(
        col("_ingested_at") < utc_datetime(last_cutoff.year, last_cutoff.month, 1)
    )
    monthly_versions = enrich_postings(
        deduplicate_candidates(
            categorize_candidates(uploaded).withColumn("since", valid_from),
            per=["since"],
        )
    ).select(
        "external_job_id",
        "since",
        "job_category",
        (col("language_guess") == DANISH).alias("is_danish"),
    )
    next_valid_from = lead("since").over(
        Window.partitionBy("external_job_id").orderBy("since")
    )
    interval_counts = (
        monthly_versions.withColumn(
            "until", coalesce(add_months(next_valid_from, -1), lit(last_cutoff))
        )
        .filter("job_category IS NOT NULL")
        .groupBy("since", "until", "job_category")
        .agg(count("*").alias("postings"), count_if("is_danish").alias("danish"))
    )
    as_of_counts = interval_counts.withColumn("as_of", explode(lit(cutoffs))).filter(
        "as_of BETWEEN since AND until"
    )
    return (
        union_all(
            [
                build_dimension_grid(
                    captures.sparkSession, as_of=cutoffs, job_category=CATEGORIES
                ),
                as_of_counts,
            ]
        )
        .groupBy("as_of", "job_category")
        .agg(
            F.sum("postings").alias("posting_count"),
            F.sum("danish").alias("danish_count"),
        )
        .fillna(0)
    )


def find_missed_by_poll(captures: DataFrame, polled_at: datetime) -> DataFrame:
    """Find postings that entered the feed after a consumer's full read but that its next poll will not return."""
    flagged = captures.withColumn("is_later", col("_ingested_at") >= polled_at)
    feed_versions = materialize(
        latest_titles(flagged, per=["is_later"]).filter("job_category IS NOT NULL"),
        "feeds",
    )
    feed_at_poll = feed_versions.filter("NOT is_later")
    new_postings = feed_versions.filter("is_later").join(
        feed_at_poll, "external_job_id", "left_anti"
    )
    day = col("scraped_date")
    cursor = col("cursor")
    reason = (
        when(day.isNull(), "undated")
        .when(day == cursor, "same_day")
        .when(day < cursor, "backfill")
    )
    return (
        new_postings.withColumn(
            "cursor", feed_at_poll.agg(F.max("scraped_date")).scalar()
        )
        .filter(cursor.isNotNull() & reason.isNotNull())
        .select(
            "external_job_id",
            "title",
            "scraped_date",
            "_ingested_at",
            reason.alias("reason"),
        )
    )


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each posting was first and last seen, and how often and how regularly it was recaptured.

    Dates come from the snapshot paths, regardless of upload time. Irrelevant postings are included.
    """
    return measure_lifetimes(read_captures(spark, data_dir))


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the relevant postings that were open, first seen and last seen on each day, by category.

    A posting is open from its first through its last capture date. Days without snapshots are included.
    """
    return count_open_postings(read_captures(spark, data_dir))


def listing_survival(
    spark: SparkSession, data_dir: str, closed_before: date = date(2026, 8, 1)
) -> DataFrame:
    """Estimate how long postings stay listed per category, censoring those that may still be open.

    Returns one row per category and observed duration in days, with the number of postings still listed,
    the number that closed at that duration, and the share expected to last longer.
    """
    return estimate_survival(read_captures(spark, data_dir), closed_before)


def lost_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report postings whose latest capture lost most of the description, with the snapshot that still contains it.

    Deduplication keeps the latest upload even if only a stub was scraped, so the posting loses its tags and salary.
    """
    return find_lost_descriptions(read_captures(spark, data_dir))


def late_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report postings for which a late-arriving snapshot superseded a more recent capture.

    Each row shows how many days behind the selected record is, whether the content differs, and whether the posting
    is missing from Silver as a result.
    """
    return audit_late_snapshots(read_captures(spark, data_dir))


def feed_backfill(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 10, 1),
    months: int = 12,
) -> DataFrame:
    """Report feed counts by category as of the start of each requested month.

    Only uploads before each cutoff count, so a posting's title and relevance reflect that point in time.
    """
    return backfill_feed(read_captures(spark, data_dir), first_month, months)


def poll_missed_postings(
    spark: SparkSession,
    data_dir: str,
    polled_at: datetime = utc_datetime(2026, 7, 15, 10),
) -> DataFrame:
    """Report feed postings that a consumer's date cursor skips because they arrived late or have no capture date.

    Assumes the consumer read the whole feed at ``polled_at``. ``reason`` is ``undated``, ``same_day`` or
    ``backfill``.
    """
    return find_missed_by_poll(read_captures(spark, data_dir), polled_at)

"""Deduplicated alerts for postings that mention a watched technology and for jobs found on both sources.

The alerts table also serves as the deduplication state. Each batch is aggregated before it is joined to that
table, so a frequently captured posting does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, struct, when

from hirelake.functions.dates import MICROS_PER_HOUR, micros_between, epoch_period_index
from hirelake.functions.titles import is_relevant
from hirelake.operators.joins import prefilter_by_keys, tiled_join
from hirelake.plans.marts import TAGS, with_tags
from hirelake.plans.matching import job_key
from hirelake.plans.silver import POSTING_KEY
from hirelake.sources.dataset import read_terms
from hirelake.sources.feeds import FEEDS, NETWORK, PORTAL
from hirelake.sources.scratch import materialize, scratch_path
from hirelake.sources.store import Table
from hirelake.streaming.batches import process_available_batches, replay_captures

# Two captures match as the same job only if they were uploaded within this many hours of each other.
MATCH_WINDOW_HOURS = 72


def send_technology_alerts(
    captures: DataFrame,
    terms: DataFrame,
    watched: Sequence[str],
    state_dir: str,
    progress: str = "progress",
) -> Table:
    """Append one alert per posting and watched term, in the first batch that mentions the term."""
    alerts = Table(captures.sparkSession, f"{state_dir}/alerts")
    tagged = with_tags(
        _filter_relevant(captures), terms.filter(col("canonical_term").isin(*watched))
    )
    mentions = tagged.select(
        *POSTING_KEY, explode(TAGS).alias("canonical_term"), "source_file"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        keys = [*POSTING_KEY, "canonical_term"]
        _append_unsent(
            alerts,
            batch.groupBy(*keys).agg(F.min("source_file").alias("source_file")),
            keys,
            label,
        )

    process_available_batches(mentions, f"{state_dir}/{progress}", process_batch)
    return alerts


def pair_sources(
    captures: DataFrame, state_dir: str, hours: int = MATCH_WINDOW_HOURS
) -> Table:
    """Append each pair of portal and network postings as soon as any of their captures match.

    Captures match if their normalized title, employer and location are equal and they were uploaded at most
    ``hours`` apart. Time is bucketed into periods of that length, storing only a posting's first and last upload
    per period: all uploads within a period match, and across adjacent periods only the closest ones matter.
    """
    spark = captures.sparkSession
    sightings = Table(spark, f"{state_dir}/sightings")
    pairs = Table(spark, f"{state_dir}/pairs")
    window_micros = hours * MICROS_PER_HOUR
    keyed = _filter_relevant(captures).select(
        "source_platform",
        "external_job_id",
        job_key().alias("job_key"),
        epoch_period_index(col("_ingested_at"), window_micros).alias("period"),
        "_ingested_at",
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        grouped = batch.filter("job_key IS NOT NULL").groupBy(
            "job_key", "period", "source_platform", "external_job_id"
        )
        upload_ranges = grouped.agg(
            F.min("_ingested_at").alias("first"), F.max("_ingested_at").alias("last")
        )
        commit = sightings.append(upload_ranges, label)
        new_df = sightings.read_commits([commit])
        all_df = new_df.withColumn("is_fresh", lit(True))
        if prior_commits := [
            other for other in sightings.commits() if other.number < commit.number
        ]:
            min_period, max_period = map(
                lit, new_df.agg(F.min("period") - 1, F.max("period") + 1).first()
            )
            old_df = sightings.read_commits(prior_commits).filter(
                col("period").between(min_period, max_period)
            )
            all_df = all_df.union(
                prefilter_by_keys(old_df, new_df, ["job_key"]).withColumn(
                    "is_fresh", lit(False)
                )
            )
        matches = _find_new_matches(all_df, window_micros)
        _append_unsent(pairs, matches, matches.columns, label)

    process_available_batches(keyed, f"{state_dir}/progress", process_batch)
    return pairs


def _find_new_matches(sightings: DataFrame, window_micros: int) -> DataFrame:
    """Find matching postings where at least one side ``is_fresh``. Older pairs were compared in earlier batches."""
    upload_range = struct("external_job_id", "first", "last")
    join_keys = ["job_key", "period", "portal_is_fresh"]
    portal = (
        sightings.filter(col("source_platform") == PORTAL.platform)
        .withColumnRenamed("is_fresh", "portal_is_fresh")
        .select(*join_keys, upload_range.alias("portal"))
    )
    portal_fresh_flags = when(col("is_fresh"), lit([True, False])).otherwise(
        lit([True])
    )
    network = (
        sightings.filter(col("source_platform") == NETWORK.platform)
        .withColumn("period", explode(sequence(col("period") - 1, col("period") + 1)))
        .withColumn("portal_is_fresh", explode(portal_fresh_flags))
        .select(*join_keys, upload_range.alias("network"))
    )
    gap_micros = greatest(
        micros_between(col("portal.last"), col("network.first")),
        micros_between(col("network.last"), col("portal.first")),
    )
    return (
        tiled_join(portal, network, join_keys)
        .filter(gap_micros <= window_micros)
        .selectExpr(
            "portal.external_job_id AS portal_job_id",
            "network.external_job_id AS network_job_id",
        )
        .distinct()
    )


def _filter_relevant(captures: DataFrame) -> DataFrame:
    return captures.filter(
        col("external_job_id").isNotNull() & is_relevant(col("title"))
    )


def _append_unsent(
    sent_alerts: Table, alerts: DataFrame, keys: list[str], label: str
) -> None:
    if sent_alerts.exists():
        alerts = materialize(alerts, "alerts")
        alerts = alerts.join(
            prefilter_by_keys(sent_alerts.read(), alerts, keys), keys, "left_anti"
        )
    sent_alerts.append(alerts, label)


def stream_technology_alerts(
    spark: SparkSession,
    data_dir: str,
    watched: Sequence[str] = ("databricks", "python", "agent_wharf"),
) -> DataFrame:
    """Stream Bronze and return the alerts sent. An alert is not retracted if a later capture drops the term."""
    captures = replay_captures(spark, data_dir)
    terms = read_terms(spark, data_dir)
    alerts = send_technology_alerts(
        captures, terms, watched, scratch_path(spark, "alerts")
    )
    return alerts.read().drop("source_platform")


def stream_cross_source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both sources' Bronze tables and return the pairs of postings that refer to the same job.

    Two captures match if they have the same title, employer and location and were uploaded at most 72 hours apart.
    """
    return pair_sources(
        replay_captures(spark, data_dir, FEEDS), scratch_path(spark, "pairs")
    ).read()

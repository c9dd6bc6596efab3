"""Silver layer: the latest capture of each posting, classified and filtered to relevant titles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    desc_nulls_last,
    length,
    struct,
    to_json,
    when,
    xxhash64,
)

from hirelake.functions.dates import date_in_path
from hirelake.functions.language import guess_language
from hirelake.functions.origins import capture_method, origin_site
from hirelake.functions.titles import classify_relevant_title
from hirelake.operators.joins import prefilter_by_keys
from hirelake.operators.ranking import first_per_key
from hirelake.operators.rows import union_all
from hirelake.sources.dataset import read_bronze, read_captures
from hirelake.sources.feeds import FEEDS, PORTAL, TEXT_COLUMNS, Feed
from hirelake.sources.scratch import materialize

SILVER_VIEW = "clean_postings"
POSTING_KEY = ("external_job_id", "source_platform")
CAPTURE_COLUMNS = (
    *POSTING_KEY,
    *TEXT_COLUMNS,
    "posted_date",
    "scraped_date",
    "source_file",
    "_ingested_at",
)
SILVER_COLUMNS = (
    *CAPTURE_COLUMNS,
    "job_category",
    "origin_site",
    "capture_method",
    "language_guess",
)

# Sort columns for deduplication. Captures from the same file with equal description lengths still tie.
RECENCY_COLUMNS = ("_ingested_at", "description_length", "source_file")

_CONTENT_COLUMNS = (*TEXT_COLUMNS, "posted_date")


def capture_order(tie_breakers: Sequence[str] = _CONTENT_COLUMNS) -> list[Column]:
    """Return the deduplication sort order: latest ingestion first, then longest description.

    The remaining columns only make the result deterministic regardless of row order or partitioning.
    """
    return [*map(desc_nulls_last, RECENCY_COLUMNS), *map(asc_nulls_last, tie_breakers)]


def prepare_candidates(captures: DataFrame) -> DataFrame:
    """Drop null keys and add ``description_length`` for ``capture_order``. The empty string is a valid key."""
    return captures.filter("external_job_id IS NOT NULL").withColumn(
        "description_length", length("description")
    )


def categorize_candidates(captures: DataFrame) -> DataFrame:
    """Prepare deduplication candidates with a ``job_category``, which is null if the title is irrelevant.

    Irrelevant captures must take part in deduplication, since a posting is excluded if one ranks first. Columns
    sorted after the title cannot change that outcome, so their other content is nulled to avoid shuffling it.
    """
    classified = prepare_candidates(captures).withColumn(
        "job_category", classify_relevant_title(col("title"))
    )
    is_relevant = col("job_category").isNotNull()
    return classified.withColumns(
        {
            name: when(is_relevant, col(name))
            for name in _CONTENT_COLUMNS
            if name != "title"
        }
    )


def deduplicate_candidates(candidates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep the first candidate by ``capture_order`` for each posting key and any extra key columns in ``per``."""
    return first_per_key(candidates, [*POSTING_KEY, *per], capture_order())


def latest_values(
    captures: DataFrame, value: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Return a small struct ``value`` from each key's latest capture, and its earliest ingestion as ``first_upload``.

    Agrees with ``deduplicate_candidates``, but the first pass shuffles only the keys, value and recency columns.
    Text is compared only where captures tie on recency and have different values.
    """
    keys = [*POSTING_KEY, *per]
    candidates = prepare_candidates(captures).withColumn("value", value)
    digest = xxhash64(to_json("value"))
    latest_max_digest = F.max(struct(*RECENCY_COLUMNS, digest.alias("digest"), "value"))
    latest_min_digest = F.max(
        struct(*RECENCY_COLUMNS, bitwise_not(digest).alias("digest"))
    )
    has_conflict = (
        latest_max_digest["digest"] != bitwise_not(latest_min_digest["digest"])
    ).alias("is_open")
    first_upload = F.min("_ingested_at").alias("first_upload")
    latest = candidates.groupBy(*keys).agg(
        latest_max_digest["value"].alias("value"), first_upload, has_conflict
    )
    latest = materialize(latest, "winning-values")
    conflicts = latest.filter("is_open").drop("value")
    if not conflicts.isEmpty():
        resolved = conflicts.join(
            deduplicate_candidates(
                prefilter_by_keys(candidates, conflicts, keys), per
            ).select(*keys, "value"),
            keys,
        )
        latest = latest.filter("NOT is_open").unionByName(
            materialize(resolved, "winning-values")
        )
    return latest.drop("is_open")


def latest_captures(captures: DataFrame) -> DataFrame:
    """Return the most recently ingested capture of every posting, relevant or not.

    An old snapshot ingested late takes precedence over newer snapshots.
    """
    return deduplicate_candidates(prepare_candidates(captures)).select(*CAPTURE_COLUMNS)


def latest_titles(captures: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the title, ``job_category`` and lineage of the latest captures, for reports that need no other text.

    Captures that still tie after sorting by title agree on all of these, so descriptions need not be shuffled.
    """
    latest = first_per_key(
        prepare_candidates(captures), [*POSTING_KEY, *per], capture_order(["title"])
    )
    unused_cols = [name for name in _CONTENT_COLUMNS if name != "title"]
    return latest.drop(*unused_cols).withColumn(
        "job_category", classify_relevant_title(col("title"))
    )


def enrich_postings(postings: DataFrame) -> DataFrame:
    """Add the derived columns that do not affect deduplication and so are computed only once per posting."""
    raw_label = col("origin_site_raw")
    return postings.withColumns(
        {
            "scraped_date": date_in_path(col("source_file")),
            "origin_site": origin_site(raw_label),
            "capture_method": capture_method(raw_label),
            "language_guess": guess_language(col("description")),
        }
    )


def select_silver_rows(enriched_postings: DataFrame) -> DataFrame:
    """Filter deduplicated, enriched postings to relevant titles and select the 17 Silver columns."""
    return enriched_postings.filter("job_category IS NOT NULL").select(*SILVER_COLUMNS)


def build_silver(captures: DataFrame) -> DataFrame:
    """Build Silver from canonical captures with a single shuffle.

    Deduplication precedes filtering: a posting whose latest title is irrelevant is excluded, regardless of
    its earlier titles.
    """
    return select_silver_rows(
        enrich_postings(deduplicate_candidates(categorize_candidates(captures)))
    )


def create_silver_view(
    spark: SparkSession, feeds: Sequence[Feed] = (PORTAL,), view_name: str = SILVER_VIEW
) -> DataFrame:
    """Register Silver as a temporary view over the catalog's ``<platform>_captures`` Bronze tables."""
    silver = build_silver(
        union_all(feed.canonical(spark.table(feed.bronze_name)) for feed in feeds)
    )
    silver.createOrReplaceTempView(view_name)
    return silver


def read_silver(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = (PORTAL,)
) -> DataFrame:
    """Build Silver from a dataset's Bronze tables without persisting it."""
    return build_silver(read_captures(spark, data_dir, feeds))


def latest_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested capture of every posting from the main source, in the canonical schema.

    Irrelevant titles are kept and null keys are dropped. Unparseable dates become null.
    """
    return latest_captures(read_captures(spark, data_dir))


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver for the main source, registering Bronze and Silver as temporary views."""
    read_bronze(spark, data_dir).createOrReplaceTempView(PORTAL.bronze_name)
    return create_silver_view(spark)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from all feeds. The same ID on two platforms counts as two postings."""
    return read_silver(spark, data_dir, FEEDS)

"""Gold layer: build, publish and test the four marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, lower, size

from hirelake.functions.dates import month_start, to_utc_midnight
from hirelake.functions.salary import salary_range
from hirelake.operators.rows import with_pushdown_barrier
from hirelake.operators.tagging import with_matching_terms
from hirelake.plans.data_tests import log_failures, run_data_tests
from hirelake.plans.silver import POSTING_KEY, read_silver
from hirelake.sources.dataset import read_terms
from hirelake.sources.scratch import scratch_path
from hirelake.sources.store import Table

MARTS = (
    "evaluation_feed",
    "salary_postings",
    "posting_technologies",
    "employer_trends",
)
TREND_KEY = ("employer", "posted_month", "job_category")
TAGS = "mentioned_technologies"

FEED_COLUMNS = (
    *POSTING_KEY,
    "title",
    "employer",
    "description",
    "url",
    "location",
    "origin_site",
    "capture_method",
    "seniority_raw",
    "job_category",
    "language_guess",
    "posted_date",
    "scraped_date",
)

# Sort each file by the column that readers filter on, to enable Parquet data skipping.
_SORT_COLUMN_BY_MART = {"evaluation_feed": "scraped_date"}


def search_text() -> Column:
    """Build the text for term matching. A null description makes it null, so the posting gets no tags."""
    return lower(concat("title", lit(" "), "description"))


def with_tags(
    postings: DataFrame, terms: DataFrame, output_column: str = TAGS
) -> DataFrame:
    """Add the technologies that each posting mentions, as an ascending array that may be empty."""
    return with_matching_terms(postings, search_text(), terms, output_column)


def with_salary_range(postings: DataFrame) -> DataFrame:
    """Add ``salary_range_raw``, which is null for a posting that discloses no range."""
    return with_pushdown_barrier(
        postings, "salary_range_raw", salary_range(col("description"))
    )


def with_posted_month(postings: DataFrame) -> DataFrame:
    """Drop undated postings and add ``posted_month``, the UTC timestamp at which the publication month starts."""
    dated = postings.filter("posted_date IS NOT NULL")
    return dated.withColumn(
        "posted_month", to_utc_midnight(month_start(col("posted_date")))
    )


def build_feed(silver: DataFrame) -> DataFrame:
    """Build the feed polled by job-fit consumers: all Silver rows, including ``other``, without lineage columns."""
    return silver.select(*FEED_COLUMNS)


def build_salaries(silver: DataFrame) -> DataFrame:
    """Return postings that disclose a monetary range, with the matched text unparsed."""
    return with_salary_range(silver).filter("salary_range_raw IS NOT NULL")


def build_technologies(silver: DataFrame, terms: DataFrame) -> DataFrame:
    """Return postings that mention a dictionary term, with the matched terms and their count."""
    term_count = size(TAGS).alias("technology_mention_count")
    return (
        with_tags(silver, terms)
        .filter(size(TAGS) > 0)
        .select(*POSTING_KEY, "scraped_date", TAGS, term_count)
    )


def build_trends(silver: DataFrame) -> DataFrame:
    """Count postings per employer, publication month and category. Null employers form their own group."""
    return (
        with_posted_month(silver)
        .groupBy(*TREND_KEY)
        .agg(count("*").alias("posting_count"))
    )


def build_marts(silver: DataFrame, terms: DataFrame) -> dict[str, DataFrame]:
    """Build the four marts, keyed by name."""
    marts = (
        build_feed(silver),
        build_salaries(silver),
        build_technologies(silver, terms),
        build_trends(silver),
    )
    return dict(zip(MARTS, marts, strict=True))


def publish(name: str, df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the table ``<output_dir>/<name>`` and return the stored rows."""
    if name in _SORT_COLUMN_BY_MART:
        df = df.sortWithinPartitions(_SORT_COLUMN_BY_MART[name])
    table = Table(df.sparkSession, f"{output_dir}/{name}")
    return table.read_commits([table.replace(df)])


def publish_and_test(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Publish one mart, to scratch space if no directory is given, and log any data test failures."""
    published = publish(name, df, output_dir or scratch_path(df.sparkSession, "marts"))
    log_failures(run_data_tests({name: published}))
    return published


def read_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read Silver and add technology tags, so reports can avoid a join with the technology mart."""
    return with_tags(read_silver(spark, data_dir), read_terms(spark, data_dir))


def evaluation_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the relevant postings for a downstream consumer.

    One row per Silver posting, without lineage columns. Postings removed from Silver are also removed from the feed.
    """
    return publish_and_test(
        "evaluation_feed", build_feed(read_silver(spark, data_dir)), output_dir
    )


def salary_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the postings that disclose a monetary range.

    ``salary_range_raw`` is the unparsed matched text. Revenue ranges match as well as salary ranges.
    """
    return publish_and_test(
        "salary_postings", build_salaries(read_silver(spark, data_dir)), output_dir
    )


def posting_technologies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the technologies that each posting mentions.

    One row per posting with at least one term. Counts distinct terms, not occurrences.
    """
    mart = build_technologies(read_silver(spark, data_dir), read_terms(spark, data_dir))
    return publish_and_test("posting_technologies", mart, output_dir)


def employer_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly posting counts per employer.

    One row per employer, publication month and category. Undated postings are excluded. Null employers are kept
    so that a failing data test surfaces the missing values.
    """
    return publish_and_test(
        "employer_trends", build_trends(read_silver(spark, data_dir)), output_dir
    )

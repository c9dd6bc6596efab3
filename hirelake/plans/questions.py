"""Queries over the marts for users and downstream consumers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    size,
)

from hirelake.functions.dates import shift_month, utc_datetime
from hirelake.operators.ranking import with_row_number, top
from hirelake.operators.rows import string_array
from hirelake.plans.marts import TAGS, build_feed, build_trends, with_tags
from hirelake.plans.silver import POSTING_KEY, read_silver
from hirelake.sources.dataset import read_terms


@dataclass(frozen=True)
class PollResult:
    """The result of a feed poll. The feed does not track polls, so the consumer must store the cursor."""

    postings: DataFrame
    cursor: date | None

    def next_cursor(self) -> date | None:
        """Return the latest capture date in the result, or the current cursor if there is none."""
        return self.postings.agg(F.max("scraped_date")).first()[0] or self.cursor


def poll(feed: DataFrame, cursor: date | None, inclusive: bool = False) -> PollResult:
    """Return the feed rows captured after ``cursor``, or all rows if it is ``None``.

    With ``inclusive``, the cursor date is read again to pick up rows that arrived later that day.
    """
    if cursor is not None:
        feed = feed.filter(
            col("scraped_date") >= cursor if inclusive else col("scraped_date") > cursor
        )
    return PollResult(feed, cursor)


def employer_totals(trends: DataFrame, month: date) -> DataFrame:
    """Sum each employer's postings across categories as ``n``, for the month containing the given date."""
    month_trends = trends.filter(
        col("posted_month") == utc_datetime(month.year, month.month, 1)
    )
    return month_trends.groupBy("employer").agg(F.sum("posting_count").alias("n"))


def top_employers(trends: DataFrame, month: date, k: int) -> DataFrame:
    """Return the ``k`` employers with the most postings in the trend mart for the given month."""
    return employer_totals(trends, month).orderBy(*_posting_count_order()).limit(k)


def rank_employers(trends: DataFrame, month: date) -> DataFrame:
    """Rank a month's employers by posting count as ``position``, avoiding a single-partition sort."""
    return with_row_number(
        employer_totals(trends, month), [], _posting_count_order(), "position"
    )


def _posting_count_order() -> list[Column]:
    return [desc("n"), asc_nulls_last("employer")]


def newest_postings(feed: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most recently published feed rows with their ``position``. Undated rows sort last."""
    newest = top(feed, [desc_nulls_last("posted_date"), asc("external_job_id")], k)
    return newest.select(
        "position",
        "external_job_id",
        "title",
        "employer",
        "location",
        "url",
        "job_category",
        "posted_date",
    )


def has_all_terms(required: Sequence[str]) -> Column:
    return size(array_except(string_array(required), TAGS)) == 0


def find_in_marts(
    technologies: DataFrame, feed: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Find postings in the published technology mart that mention every required term, and join their details."""
    matches = technologies.filter(has_all_terms(required)).join(feed, list(POSTING_KEY))
    return matches.select("external_job_id", "title", "employer", TAGS)


def find_in_silver(
    silver: DataFrame, terms: DataFrame, required: Sequence[str]
) -> DataFrame:
    """Compute the ``find_in_marts`` result from Silver. Only postings with all required terms are fully tagged."""
    partially_tagged = with_tags(
        silver, terms.filter(col("canonical_term").isin(*required))
    )
    matches = with_tags(
        partially_tagged.filter(has_all_terms(required)).drop(TAGS), terms
    )
    return matches.select("external_job_id", "title", "employer", TAGS)


def top_employers_last_month(
    spark: SparkSession, data_dir: str, today: date = date(2026, 8, 30), k: int = 10
) -> DataFrame:
    """Return the ``k`` employers with the highest count of relevant postings in the calendar month before ``today``.

    Names are matched exactly, and ties are broken alphabetically.
    """
    return top_employers(
        build_trends(read_silver(spark, data_dir)), shift_month(today, -1), k
    )


def employer_ranking(
    spark: SparkSession, data_dir: str, month: date = date(2026, 8, 1)
) -> DataFrame:
    """Rank all employers by their number of relevant postings in the given month.

    Positions are unique: ties are broken alphabetically by name, with nulls last.
    """
    return rank_employers(build_trends(read_silver(spark, data_dir)), month)


def postings_with_terms(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("databricks", "python"),
) -> DataFrame:
    """Return the postings that mention all required technologies.

    Each row includes all of the posting's tags. The result is empty if a required term is not in the dictionary.
    """
    return find_in_silver(
        read_silver(spark, data_dir), read_terms(spark, data_dir), required
    )


def postings_since(
    spark: SparkSession, data_dir: str, cursor: date | None = date(2026, 8, 20)
) -> DataFrame:
    """Return the feed postings captured after ``cursor``. Recaptured postings are delivered again."""
    return poll(build_feed(read_silver(spark, data_dir)), cursor).postings


def latest_postings(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Return the ``k`` newest postings in the feed by publication date.

    Dates are used as reported by the job boards, so future-dated postings sort first.
    """
    return newest_postings(build_feed(read_silver(spark, data_dir)), k)

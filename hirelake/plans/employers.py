"""Employer and market-wide reports. Employer names are matched exactly unless a report merges spelling variants."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    grouping_id,
    inline,
    left,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from hirelake.functions.dates import month_start, to_utc_date
from hirelake.functions.language import DANISH
from hirelake.functions.text import employer_base, hash128
from hirelake.operators.components import find_connected_components
from hirelake.operators.joins import lookup_join, with_group_totals
from hirelake.operators.rows import spread
from hirelake.plans.marts import TAGS, build_trends, read_tagged, with_salary_range
from hirelake.plans.silver import read_silver
from hirelake.sources.scratch import materialize

# Minimum name length for fuzzy matching. Shorter names are too often one edit apart to assume a typo.
MIN_LENGTH_FOR_TYPOS = 10


def profile_employers(tagged: DataFrame, top_terms: int = 5) -> DataFrame:
    """Build one profile row per employer in a single pass over tagged Silver postings.

    Postings are pre-aggregated by employer and category, site or term. This bounds each employer's collected list
    by the dictionary size, even for a skewed key such as an agency with a third of all postings.
    """

    def build_facet(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("value"))

    def when_facet(kind: str, value: Column) -> Column:
        return when(col("kind") == kind, value)

    scalar_facets = array(
        build_facet("category", col("job_category")),
        build_facet("site", col("origin_site")),
    )
    facets = inline(
        concat(scalar_facets, transform(TAGS, lambda term: build_facet("term", term)))
    )
    facet_counts = (
        with_salary_range(tagged.filter("employer IS NOT NULL"))
        .select("employer", "posted_date", "language_guess", "salary_range_raw", facets)
        .groupBy("employer", "kind", "value")
        .agg(
            count("*").alias("postings"),
            F.min("posted_date").alias("first_posted"),
            F.max("posted_date").alias("last_posted"),
            count_if(col("language_guess") == DANISH).alias("danish"),
            count("salary_range_raw").alias("disclosing"),
        )
    )
    posting_count = F.sum(when_facet("category", col("postings")))
    frequency_sort_key = struct(-col("postings"), "value")
    ranked_terms = sort_array(collect_list(when_facet("term", frequency_sort_key)))[
        "value"
    ]
    return facet_counts.groupBy("employer").agg(
        posting_count.alias("posting_count"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        count(when_facet("site", col("value"))).alias("site_count"),
        F.min(when_facet("category", frequency_sort_key))["value"].alias(
            "main_category"
        ),
        (F.sum(when_facet("category", col("danish"))) / posting_count).alias(
            "danish_share"
        ),
        (F.sum(when_facet("category", col("disclosing"))) / posting_count).alias(
            "salary_share"
        ),
        F.slice(ranked_terms, 1, top_terms).alias("top_technologies"),
    )


def track_momentum(trends: DataFrame, first_month: date, last_month: date) -> DataFrame:
    """Compute each employer's month-over-month change and monthly rank, up to two months after it last posted.

    Ranks are derived from a histogram of posting counts, which avoids sorting all of a month's employers.
    """

    def sum_postings_at_lag(lag_months: int) -> Column:
        return F.sum(when(col("age") == lag_months, col("posting_count")).otherwise(0))

    employer_months = (
        trends.filter("employer IS NOT NULL")
        .withColumn("age", explode(lit([0, 1, 2])))
        .withColumn("month_start", add_months(to_utc_date(col("posted_month")), "age"))
        .filter(col("month_start").between(first_month, last_month))
        .groupBy("employer", "month_start")
        .agg(
            sum_postings_at_lag(0).alias("posting_count"),
            (sum_postings_at_lag(0) - sum_postings_at_lag(1)).alias("monthly_change"),
            F.sum("posting_count").alias("trailing_count"),
        )
    )
    employer_months = materialize(employer_months, "employer-months")
    rank_keys = ["month_start", "posting_count"]
    cumulative_employers = F.sum("count").over(
        Window.partitionBy("month_start").orderBy(desc("posting_count"))
    )
    ranks = (
        employer_months.groupBy(*rank_keys)
        .count()
        .select(
            *rank_keys, (cumulative_employers - col("count") + 1).alias("month_rank")
        )
    )
    return lookup_join(employer_months, ranks, rank_keys, "inner")


def summarize_market(silver: DataFrame) -> DataFrame:
    """Build the market cube, pre-aggregating by dimensions and employer before the cube's 16x row expansion."""
    dimensions = ["job_category", "origin_site", "language_guess", "month_start"]
    pre_aggregated = (
        with_salary_range(silver)
        .withColumn("month_start", month_start(col("posted_date")))
        .groupBy(*dimensions, "employer")
        .agg(
            count("*").alias("postings"), count("salary_range_raw").alias("disclosing")
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("postings").alias("posting_count"),
        count_distinct("employer").alias("employer_count"),
        F.sum("disclosing").alias("salary_count"),
    )
    salary_share = (col("salary_count") / col("posting_count")).alias("salary_share")
    return cube.select(
        "rolled_up",
        *dimensions,
        "posting_count",
        "employer_count",
        "salary_count",
        salary_share
    )


def merge_spellings(silver: DataFrame) -> DataFrame:
    """Cluster employer names that differ only in case, whitespace, legal form or single-character typos."""
    employer_counts = (
        silver.filter("employer IS NOT NULL")
        .groupBy("employer")
        .agg(count("*").alias("posting_count"))
    )
    with_match_keys = spread(employer_counts).withColumn(
        "links", _fuzzy_match_keys(employer_base(col("employer")))
    )
    return with_group_totals(
        find_connected_components(with_match_keys, "links"),
        ["component"],
        F.min(struct(-col("posting_count"), "employer"))["employer"].alias(
            "canonical_employer"
        ),
        F.sum("posting_count").alias("group_postings"),
    ).drop("component")


def _fuzzy_match_keys(name: Column) -> Column:
    """Build match keys that two names share if and only if they are equal, or long enough and one edit apart.

    Each key hashes the prefix and suffix around a gap of zero or one characters. Names that share a key differ
    only within that gap, so no pairwise comparison is needed.
    """

    def build_keys(base_name: Column) -> Column:
        def build_gap_keys(gap_width: int) -> Column:
            positions = sequence(lit(0), length(base_name) - gap_width)
            return transform(
                positions,
                lambda pos: hash128(
                    pos, left(base_name, pos), substr(base_name, pos + 1 + gap_width)
                ),
            )

        meets_min_length = length(base_name) >= MIN_LENGTH_FOR_TYPOS
        return when(
            meets_min_length, concat(build_gap_keys(0), build_gap_keys(1))
        ).otherwise(array(hash128(base_name)))

    return flatten(transform(array(name), build_keys))


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employer's posting activity, main job category, language, salary disclosure and top technologies."""
    return profile_employers(read_tagged(spark, data_dir))


def employer_momentum(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 9, 1),
    last_month: date = date(2026, 8, 1),
) -> DataFrame:
    """Report month-over-month hiring changes per employer, including the months just after it stopped posting.

    ``trailing_count`` covers the current and two preceding months. Employers with equal counts share a rank.
    """
    return track_momentum(
        build_trends(read_silver(spark, data_dir)), first_month, last_month
    )


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report postings, employers and salary disclosure for every combination of category, site, language and month.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up dimensions, valued 8, 4, 2 and 1 respectively.
    It distinguishes subtotal nulls from nulls in the data.
    """
    return summarize_market(read_silver(spark, data_dir))


def employer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer name to its most frequent spelling, so rankings can treat variants as one employer.

    Names are merged transitively when they differ in case, whitespace, legal form or, if long enough, one character.
    """
    return merge_spellings(read_silver(spark, data_dir))

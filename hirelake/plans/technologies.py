"""Reports on employer demand for technologies.

``tagged`` is Silver with each posting's possibly empty tags, from ``marts.with_tags``. Reports that exclude
untagged postings also accept the technology mart. Collected arrays and window partitions in this module are
bounded by the size of the dictionary.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    map_from_entries,
    month,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    year,
)

from hirelake.functions.dates import month_start
from hirelake.functions.titles import normalize_seniority
from hirelake.operators.ranking import top_per_key
from hirelake.operators.rows import explode_with_total, literal_rows
from hirelake.plans.marts import TAGS, read_tagged
from hirelake.sources.dataset import read_terms
from hirelake.sources.scratch import materialize

# Default start and end posting dates of the recent period, both inclusive.
RECENT = (date(2026, 6, 1), date(2026, 8, 31))


def split_by_period(postings: DataFrame, recent: Sequence[date]) -> DataFrame:
    """Keep postings published by the end of the recent period, and flag those within it as ``is_recent``."""
    start_date, end_date = recent
    return postings.filter(col("posted_date") <= end_date).withColumn(
        "is_recent", col("posted_date") >= start_date
    )


def count_baskets(tagged: DataFrame) -> DataFrame:
    """Materialize the posting ``count`` per distinct non-empty tag set. There are far fewer sets than postings."""
    return materialize(tagged.filter(size(TAGS) > 0).groupBy(TAGS).count(), "baskets")


def _count_mentions(tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count postings per group and mentioned term. The row with a null term holds the group total."""
    mentions = tagged.select(
        *keys, explode_with_total(col(TAGS)).alias("canonical_term")
    )
    return mentions.groupBy(*keys, "canonical_term").agg(
        count("*").alias("posting_count")
    )


def _compute_term_shares(
    tagged: DataFrame, terms: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``posting_count``, ``postings`` and ``posting_share`` per group and term, including unmentioned terms."""
    entry = when(
        col("canonical_term").isNotNull(), struct("canonical_term", "posting_count")
    )
    group_counts = (
        _count_mentions(tagged, keys)
        .groupBy(*keys)
        .agg(
            F.max("posting_count").alias("postings"),
            map_from_entries(collect_list(entry)).alias("counts"),
        )
    )
    return (
        group_counts.withColumn(
            "dictionary", terms.agg(collect_set("canonical_term")).scalar()
        )
        .withColumn("canonical_term", explode("dictionary"))
        .withColumn(
            "posting_count",
            coalesce(try_element_at("counts", "canonical_term"), lit(0)),
        )
        .withColumn("posting_share", col("posting_count") / col("postings"))
    )


def count_terms(tagged: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the count and share of postings that mention each dictionary term."""
    return _compute_term_shares(tagged, terms, []).select(
        "canonical_term", "posting_count", "posting_share"
    )


def monthly_shares(tagged: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each dictionary term's posting share by publication month, omitting months without postings."""
    dated = tagged.filter("posted_date IS NOT NULL").withColumn(
        "month_start", month_start(col("posted_date"))
    )
    month_window = Window.partitionBy("canonical_term").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def compute_share(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.sum("posting_count").over(frame) / F.sum("postings").over(frame)

    return _compute_term_shares(dated, terms, ["month_start"]).select(
        "canonical_term",
        "month_start",
        "posting_count",
        "posting_share",
        compute_share(-1, -1).alias("previous_share"),
        compute_share(-2, 0).alias("trailing_share"),
    )


def top_terms_by_role(tagged: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most mentioned terms per category and seniority, with their rank as ``position``."""
    group_keys = ["job_category", "seniority"]
    counts = _count_mentions(
        tagged.withColumn("seniority", normalize_seniority(col("seniority_raw"))),
        group_keys,
    )
    share = col("posting_count") / F.max("posting_count").over(
        Window.partitionBy(*group_keys)
    )
    term_shares = counts.withColumn("posting_share", share).filter(
        "canonical_term IS NOT NULL"
    )
    top_terms = top_per_key(
        term_shares, group_keys, [desc("posting_count"), asc("canonical_term")], k
    )
    return top_terms.select(
        *group_keys, "position", "canonical_term", "posting_count", "posting_share"
    )


def rank_by_adoption(
    tagged: DataFrame, terms: DataFrame, recent: Sequence[date]
) -> DataFrame:
    """Rank terms by employer adoption rate.

    An adopter mentions a term in the recent period and has earlier postings, none of which mention it.
    """
    usage = (
        split_by_period(tagged.filter("employer IS NOT NULL"), recent)
        .select(
            "employer",
            "is_recent",
            explode_with_total(col(TAGS)).alias("canonical_term"),
        )
        .groupBy("employer", "canonical_term")
        .agg(
            bool_or(~col("is_recent")).alias("earlier"),
            bool_or("is_recent").alias("recently"),
        )
        .withColumn(
            "is_established", bool_or("earlier").over(Window.partitionBy("employer"))
        )
    )
    employer_counts = usage.groupBy("canonical_term").agg(
        count_if("earlier").alias("earlier_employers"),
        count_if("recently").alias("recent_employers"),
        count_if(col("recently") & col("is_established") & ~col("earlier")).alias(
            "adopters"
        ),
    )
    return (
        terms.select("canonical_term")
        .join(employer_counts, "canonical_term", "left")
        .fillna(0)
        .withColumn("adoption_rate", col("adopters") / (col("earlier_employers") + 1))
        .withColumn(
            "position",
            row_number().over(Window.orderBy(desc("adoption_rate"), "canonical_term")),
        )
    )


def count_term_pairs(tagged: DataFrame) -> DataFrame:
    """Compute term co-occurrence counts, lift and Jaccard similarity from distinct tag sets rather than per posting."""
    baskets = count_baskets(tagged)
    exploded = baskets.select(
        TAGS, "count", posexplode(TAGS).alias("position", "term_a")
    )
    term_counts = exploded.groupBy("term_a").agg(F.sum("count").alias("count_a"))
    pairs = (
        exploded.withColumn(
            "term_b", explode(F.slice(TAGS, col("position") + 2, size(TAGS)))
        )
        .groupBy("term_a", "term_b")
        .agg(F.sum("count").alias("pair_count"))
        .join(term_counts, "term_a")
        .join(term_counts.toDF("term_b", "count_b"), "term_b")
    )
    pair_count = col("pair_count").cast("double")
    count_a = col("count_a").cast("double")
    count_b = col("count_b")
    return pairs.select(
        "term_a", "term_b", "pair_count", "count_a", "count_b"
    ).withColumns(
        {
            "lift": pair_count
            * baskets.agg(F.sum("count")).scalar()
            / (count_a * count_b),
            "jaccard": pair_count / (count_a + count_b - pair_count),
        }
    )


def mine_stacks(tagged: DataFrame, one_in: int) -> DataFrame:
    """Mine frequent itemsets of two or more terms with FP-growth.

    An itemset must appear in at least two postings and in at least ``1 / one_in`` of the tagged postings.
    """
    baskets = materialize(tagged.filter(size(TAGS) > 0).select(TAGS), "baskets")
    basket_count = baskets.count()
    min_count = max(2, math.ceil(basket_count / one_in))
    if basket_count < min_count:
        stacks = literal_rows(
            tagged.sparkSession, [], "terms array<string>, freq bigint"
        )
    else:
        # FP-growth converts minSupport back to a count; subtracting 0.5 avoids a floating-point off-by-one.
        itemsets = (
            FPGrowth(itemsCol=TAGS, minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
        stacks = itemsets.select(sort_array("items").alias("terms"), "freq").filter(
            size("terms") > 1
        )
        stacks = materialize(stacks, "stacks")
    immediate_subset = explode(
        transform("terms", lambda term: array_remove("terms", term))
    )
    non_maximal = stacks.select(
        immediate_subset.alias("terms"), lit(True).alias("is_contained")
    ).distinct()
    return stacks.join(non_maximal, "terms", "left").select(
        array_join("terms", ",").alias("stack_terms"),
        size("terms").alias("stack_size"),
        col("freq").alias("posting_count"),
        (col("freq") / basket_count).alias("support"),
        isnull("is_contained").alias("is_maximal"),
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that mention each dictionary term, including terms with no mentions.

    The share is relative to all relevant postings, tagged or not.
    """
    return count_terms(read_tagged(spark, data_dir), read_terms(spark, data_dir))


def technology_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each term's monthly share of postings, with its previous-month and trailing three-month shares."""
    return monthly_shares(read_tagged(spark, data_dir), read_terms(spark, data_dir))


def category_top_technologies(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` most requested terms for each job category and seniority.

    The share is relative to all postings in the group, tagged or not.
    """
    return top_terms_by_role(read_tagged(spark, data_dir), k)


def emerging_technologies(
    spark: SparkSession, data_dir: str, recent: Sequence[date] = RECENT
) -> DataFrame:
    """Rank terms by recent adoption among established employers.

    Each employer counts once regardless of posting volume, so that a single agency cannot skew the ranking.
    """
    return rank_by_adoption(
        read_tagged(spark, data_dir), read_terms(spark, data_dir), recent
    )


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which terms co-occur, and how much more often than by chance.

    Returns one row per pair of terms that share a posting. A lift of 1 means independence among tagged postings.
    """
    return count_term_pairs(read_tagged(spark, data_dir))


def frequent_technology_stacks(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find all combinations of two or more terms that employers frequently request together.

    The minimum support is ``1 / one_in`` of tagged postings. A stack is maximal if it has no frequent proper superset.
    """
    return mine_stacks(read_tagged(spark, data_dir), one_in)

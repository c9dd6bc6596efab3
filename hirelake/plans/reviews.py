"""Reports for tuning the title, origin, salary and language rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from hirelake.functions.language import DANISH, DANISH_THRESHOLD, count_danish_letters
from hirelake.functions.origins import capture_method, origin_site
from hirelake.functions.salary import (
    RANGE_PATTERNS,
    extract_salary_range,
    mentions_currency,
)
from hirelake.functions.titles import is_relevant, job_category, rule_result
from hirelake.operators.joins import lookup_join
from hirelake.operators.ranking import first_per_key
from hirelake.plans.silver import latest_captures, latest_titles, read_silver
from hirelake.sources.dataset import read_captures, read_table


def latest_labels(reviews: DataFrame, label_col: str) -> DataFrame:
    """Return the latest non-null ``label_col`` per ``external_job_id`` as ``label``, with its ``reviewed_at``."""
    labeled = reviews.dropna(subset=["portal_job_id", label_col])
    latest = first_per_key(
        labeled, ["portal_job_id"], [desc("reviewed_at"), desc("review_id")]
    )
    return latest.select(
        col("portal_job_id").alias("external_job_id"),
        col(label_col).alias("label"),
        "reviewed_at",
    )


def join_latest_labels(
    postings: DataFrame, reviews: DataFrame, label_col: str
) -> DataFrame:
    """Inner join postings to their latest manual ``label``, taken from ``label_col``."""
    return postings.join(latest_labels(reviews, label_col), "external_job_id")


def review_titles(captures: DataFrame) -> DataFrame:
    """Count captures per title, then classify, so that the rules run once per distinct title."""
    title_counts = captures.groupBy("title").agg(count("*").alias("capture_count"))
    return title_counts.withColumns(
        {
            "job_category": job_category(col("title")),
            "is_kept": is_relevant(col("title")),
        }
    )


def review_origins(captures: DataFrame) -> DataFrame:
    """Collect raw labels and count captures and postings per origin site and capture method.

    Labels are collected separately to keep ``collect_list`` out of the large posting count aggregation.
    """
    raw_label = col("origin_site_raw")
    origin_keys = ["origin_site", "capture_method"]
    normalized_cols = {
        "origin_site": origin_site(raw_label),
        "capture_method": capture_method(raw_label),
    }
    label_counts = captures.groupBy(raw_label).count().withColumns(normalized_cols)
    origin_labels = label_counts.groupBy(*origin_keys).agg(
        sort_array(collect_list(raw_label)).alias("raw_labels"),
        F.sum("count").alias("capture_count"),
    )
    posting_origins = (
        captures.select(raw_label, "external_job_id")
        .distinct()
        .withColumns(normalized_cols)
    )
    posting_counts = posting_origins.groupBy(*origin_keys).agg(
        count_distinct("external_job_id").alias("posting_count")
    )
    return lookup_join(origin_labels, posting_counts, origin_keys, "inner")


def review_salaries(silver: DataFrame) -> DataFrame:
    """Extract each salary range pattern independently. Several can match, and their matches may overlap."""
    description = col("description")
    matches = silver.filter(mentions_currency(description)).select(
        "external_job_id",
        *(
            extract_salary_range(description, shape).alias(f"{shape}_match")
            for shape in RANGE_PATTERNS
        ),
    )
    matched_shapes = [
        when(col(f"{shape}_match").isNotNull(), shape) for shape in RANGE_PATTERNS
    ]
    return matches.withColumn("chosen_shape", coalesce(*matched_shapes, lit("none")))


def calibrate_language(labeled: DataFrame, max_threshold: int = 30) -> DataFrame:
    """Compute the confusion matrix and F1 of Danish detection per threshold, from one histogram of marker counts."""
    marker_count = least(
        count_danish_letters(col("description")), lit(max_threshold)
    ).alias("markers")
    histogram = labeled.groupBy(
        marker_count, (col("label") == DANISH).alias("is_danish")
    ).count()
    # Add a zero-count bin so that every threshold gets a row even if there are no reviews.
    padded_histogram = histogram.union(labeled.sparkSession.sql("SELECT 0, false, 0"))
    is_flagged = col("markers") >= col("threshold")
    is_danish = col("is_danish")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    confusion_counts = (
        padded_histogram.withColumn(
            "threshold", explode(sequence(lit(1), lit(max_threshold)))
        )
        .groupBy("threshold")
        .agg(
            count_where(is_flagged & is_danish).alias("true_positives"),
            count_where(is_flagged & ~is_danish).alias("false_positives"),
            count_where(~is_flagged & is_danish).alias("false_negatives"),
            count_where(~is_flagged & ~is_danish).alias("true_negatives"),
        )
    )
    f1_numerator = 2 * col("true_positives")
    f1 = try_divide(
        f1_numerator, f1_numerator + col("false_positives") + col("false_negatives")
    )
    return confusion_counts.withColumns(
        {"f1": f1, "is_current": col("threshold") == DANISH_THRESHOLD}
    )


def compare_title_rules(labeled: DataFrame) -> DataFrame:
    """Build a confusion matrix of manual role labels against rule results, with each cell's most common title."""
    title_counts = labeled.groupBy(col("label").alias("role_label"), "title").count()
    most_common_title = F.min(
        when(col("title").isNotNull(), struct(-col("count"), "title"))
    )["title"]
    confusion_counts = title_counts.groupBy(
        "role_label", rule_result(col("title")).alias("rule_result")
    ).agg(
        F.sum("count").alias("posting_count"),
        most_common_title.alias("commonest_title"),
    )
    share = col("posting_count") / F.sum("posting_count").over(
        Window.partitionBy("role_label")
    )
    return confusion_counts.select(
        "role_label",
        "rule_result",
        "posting_count",
        share.alias("label_share"),
        "commonest_title",
    )


def title_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct raw title with its category and whether Silver keeps it.

    The capture count per title shows where a change to the title rules would matter.
    """
    return review_titles(read_captures(spark, data_dir))


def origin_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw source labels are normalized to each origin site and capture method."""
    return review_origins(read_captures(spark, data_dir))


def salary_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every posting that mentions a currency, with the match for each salary range pattern.

    ``chosen_shape`` is the pattern that the salary mart uses. Check rows with ``none`` for missed ranges.
    """
    return review_salaries(read_silver(spark, data_dir))


def language_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix of Danish detection on reviewed postings, at thresholds from 1 to 30.

    A posting's latest language label is the ground truth. ``is_current`` marks the threshold that Silver uses.
    """
    reviews = read_table(spark, data_dir, "posting_reviews")
    return calibrate_language(
        join_latest_labels(
            latest_captures(read_captures(spark, data_dir)), reviews, "language_label"
        )
    )


def title_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which roles the title rules misclassify or drop, based on reviewed postings.

    Returns one row per manual role label and rule result, with its share of that role's postings.
    """
    reviews = read_table(spark, data_dir, "posting_reviews")
    return compare_title_rules(
        join_latest_labels(
            latest_titles(read_captures(spark, data_dir)), reviews, "role_label"
        )
    )

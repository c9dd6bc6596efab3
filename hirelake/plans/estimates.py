"""Approximate reports over all of Bronze, using fixed-size sketches that can be merged across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from hirelake.functions.dates import (
    MICROS_PER_HOUR,
    micros_between,
    month_start,
    to_utc_midnight,
)
from hirelake.functions.origins import origin_site
from hirelake.plans.silver import latest_values
from hirelake.sources.dataset import read_bronze, read_captures

# Log2 of the number of HyperLogLog registers, giving a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_distinct(captures: DataFrame) -> DataFrame:
    """Estimate distinct postings and employers with HLL sketches per site and month, merging them for totals."""

    def build_sketch(col_name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), SKETCH_BITS
        )

    sketches = (
        captures.withColumns(
            {
                "origin_site": origin_site(col("origin_site_raw")),
                "month_start": month_start(col("scraped_date")),
            }
        )
        .filter("origin_site_raw IS NOT NULL AND month_start IS NOT NULL")
        .groupBy("origin_site", "month_start")
        .agg(
            count("*").alias("captures"),
            build_sketch("external_job_id").alias("ids"),
            build_sketch("employer").alias("names"),
        )
    )
    return sketches.cube("origin_site", "month_start").agg(
        F.sum("captures").alias("capture_count"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("posting_estimate"),
        hll_sketch_estimate(hll_union_agg("names")).alias("employer_estimate"),
    )


def estimate_capture_lag(captures: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in hours from publication date to first upload, per origin site."""
    latest = latest_values(captures, struct("origin_site_raw", "posted_date"))
    postings = latest.select("first_upload", "value.*").filter(
        "posted_date IS NOT NULL"
    )
    lag_hours = (
        micros_between(to_utc_midnight(col("posted_date")), col("first_upload"))
        / MICROS_PER_HOUR
    )
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = percentile_approx(
        lag_hours, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return postings.groupBy(
        origin_site(col("origin_site_raw")).alias("origin_site")
    ).agg(
        count("*").alias("posting_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support_denominator: int = 100
) -> DataFrame:
    """Return the values that occur in at least ``1 / support_denominator`` of all rows, with their counts.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The second
    pass counts only those candidates, so the long tail of rare values is never shuffled.
    """
    candidates = df.freqItems(list(columns), support=0.5 / support_denominator).first()
    candidate_cols = [
        when(
            col(name).isin([value for value in values if value is not None]), col(name)
        ).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "column_value")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("count_estimate"))
        .filter(
            col("count_estimate") * support_denominator >= df.agg(count("*")).scalar()
        )
    )


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and employers per origin site and capture month, with totals.

    A null site or month marks a total, which counts each distinct value once. Captures missing either are excluded.
    """
    return estimate_distinct(read_captures(spark, data_dir))


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from a posting's publication to its first upload, per origin site.

    The p50, p90 and p99 values are approximate and in hours. A future publication date produces a negative lag.
    """
    return estimate_capture_lag(read_captures(spark, data_dir))


def approx_dominant_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("portal_job_id", "company", "title", "location"),
) -> DataFrame:
    """Find heavy-hitter IDs, employers, titles and locations in raw captures, such as promoted postings and agencies.

    A value is reported if it occurs in at least 1% of rows. These are the hot keys that would skew a naive join.
    """
    return find_heavy_hitters(read_bronze(spark, data_dir), columns)

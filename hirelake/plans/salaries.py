"""Conversion of disclosed salary ranges to Danish kroner (DKK), and the pay reports built on it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    stddev,
    unix_date,
    when,
)

from hirelake.functions.salary import range_amounts, range_currency
from hirelake.functions.titles import normalize_seniority
from hirelake.operators.joins import lookup_join, with_group_totals
from hirelake.operators.ranking import exact_quantiles
from hirelake.operators.rows import with_pushdown_barrier
from hirelake.plans.marts import TAGS, build_salaries, with_tags
from hirelake.plans.silver import read_silver
from hirelake.sources.dataset import read_table, read_terms
from hirelake.sources.scratch import materialize

HOME_CURRENCY = "DKK"

# Minimum and maximum midpoint, in DKK, accepted as yearly pay. Excludes monthly salaries and budget figures.
YEARLY_PAY_BOUNDS = (200_000, 3_000_000)


def convert_to_dkk(postings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the currency, amounts and exchange rate for ``salary_range_raw``, and its bounds in DKK.

    Uses the latest valid rate on or before ``posted_date``, or ``scraped_date`` if that is null. Rates are
    forward-filled daily, which turns the as-of join into an equi-join on currency and day.
    """
    valid_rates = rates.filter(
        (col("dkk_per_unit") > 0) & (col("dkk_per_unit") < float("inf"))
    )
    last_rate_day = lit(valid_rates.agg(F.max(unix_date("rate_date"))).first()[0]).cast(
        "int"
    )
    next_rate_day = lead(unix_date("rate_date")).over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = (
        valid_rates.distinct()
        .withColumn("until", coalesce(next_rate_day - 1, last_rate_day))
        .select(
            "currency",
            explode(sequence(unix_date("rate_date"), "until")).alias("day"),
            "dkk_per_unit",
        )
    )

    raw_range = col("salary_range_raw")
    posting_day = unix_date(coalesce("posted_date", "scraped_date"))
    parsed = with_pushdown_barrier(
        postings, "amounts", range_amounts(raw_range)
    ).withColumns(
        {
            "currency": range_currency(raw_range),
            "low_amount": array_min("amounts"),
            "high_amount": array_max("amounts"),
            "day": when(posting_day > last_rate_day, last_rate_day).otherwise(
                posting_day
            ),
        }
    )
    rate = when(col("currency") == HOME_CURRENCY, 1.0).otherwise(col("dkk_per_unit"))
    converted = lookup_join(parsed, daily_rates, ["currency", "day"]).withColumns(
        {
            "dkk_per_unit": rate,
            "low_dkk": col("low_amount") * rate,
            "high_dkk": col("high_amount") * rate,
        }
    )
    return converted.drop("amounts", "day")


def yearly_pay() -> Column:
    """Return the midpoint of a converted range if it is within ``YEARLY_PAY_BOUNDS``, otherwise null."""
    midpoint = (col("low_dkk") + col("high_dkk")) / 2
    return when(midpoint.between(*YEARLY_PAY_BOUNDS), midpoint)


def pay_bands(converted: DataFrame) -> DataFrame:
    """Compute yearly pay quartiles per category and seniority from the output of ``convert_to_dkk``."""
    group_keys = ["job_category", "seniority"]
    salaries = converted.withColumns(
        {"seniority": normalize_seniority(col("seniority_raw")), "pay": yearly_pay()}
    )
    quartiles = {"p25_dkk": 0.25, "median_dkk": 0.5, "p75_dkk": 0.75}
    bands = exact_quantiles(salaries, group_keys, "pay", quartiles)
    return bands.select(
        *group_keys,
        col("count").alias("posting_count"),
        col("mean").alias("mean_dkk"),
        *quartiles,
    )


def pay_premiums(converted: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute each term's pay premium relative to the mean pay for the same category and seniority.

    Comparing within peer groups keeps a tool from looking well paid merely because senior jobs ask for it.
    """
    salaries = converted.withColumns(
        {"seniority": normalize_seniority(col("seniority_raw")), "pay": yearly_pay()}
    )
    group_keys = ["job_category", "seniority"]
    tagged = materialize(
        with_tags(salaries.filter("pay IS NOT NULL"), terms).select(
            *group_keys, "pay", TAGS
        ),
        "paid",
    )
    premium = col("pay") / col("peer_pay") - 1
    return (
        with_group_totals(tagged, group_keys, avg("pay").alias("peer_pay"))
        .withColumn("canonical_term", explode(TAGS))
        .groupBy("canonical_term")
        .agg(
            count("*").alias("posting_count"),
            avg("pay").alias("mean_dkk"),
            avg(premium).alias("premium"),
            (stddev(premium) / sqrt(count("*"))).alias("standard_error"),
        )
    )


def _read_converted_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_to_dkk(
        build_salaries(read_silver(spark, data_dir)),
        read_table(spark, data_dir, "exchange_rates"),
    )


def salary_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of each disclosed salary range in its original currency and in DKK.

    Uses the latest exchange rate as of the posting date. Pay periods and words such as "million" are not parsed.
    """
    return _read_converted_salaries(spark, data_dir).select(
        "external_job_id",
        "currency",
        "low_amount",
        "high_amount",
        "dkk_per_unit",
        "low_dkk",
        "high_dkk",
    )


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and exact quartiles of disclosed yearly pay by job category and seniority.

    Each range is represented by its midpoint. Midpoints outside ``YEARLY_PAY_BOUNDS`` are excluded.
    """
    return pay_bands(_read_converted_salaries(spark, data_dir))


def technology_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pay premium of postings that mention each technology, relative to comparable jobs.

    A ``premium`` of 0.1 is 10% above the mean for the same category and seniority. Only disclosed yearly pay
    is included, so interpret the premium together with its standard error.
    """
    return pay_premiums(
        _read_converted_salaries(spark, data_dir), read_terms(spark, data_dir)
    )

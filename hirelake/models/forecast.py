"""Weekly posting volume forecasts by job category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    regr_slope,
    when,
)

from hirelake.functions.dates import week_start
from hirelake.functions.titles import CATEGORIES
from hirelake.operators.rows import build_dimension_grid, union_all
from hirelake.plans.silver import read_silver

# Number of trailing history weeks averaged to estimate the current level, which is also the baseline forecast.
LEVEL_WEEKS = 8

# Fraction of the long-run trend expected to continue. Weekly counts are noisy, and growth levels off.
TREND_DAMPING = 0.5


def forecast_volume(
    silver: DataFrame, first_monday: date, history_weeks: int, horizon_weeks: int
) -> DataFrame:
    """Return the actual count, baseline level and damped-trend forecast for each category and horizon week."""
    week_starts = [
        first_monday + timedelta(weeks=week_index)
        for week_index in range(history_weeks + horizon_weeks)
    ]
    postings = silver.select(
        "job_category",
        week_start(col("posted_date")).alias("week_start"),
        "external_job_id",
    )
    weekly_counts = (
        union_all(
            [
                build_dimension_grid(
                    silver.sparkSession, job_category=CATEGORIES, week_start=week_starts
                ),
                postings,
            ]
        )
        .filter(col("week_start").between(week_starts[0], week_starts[-1]))
        .groupBy("job_category", "week_start")
        .agg(F.count("external_job_id").alias("actual_count"))
    )
    week_index = datediff("week_start", lit(first_monday)) / 7
    count = col("actual_count")
    is_history = week_index < history_weeks
    is_recent = is_history & (week_index >= history_weeks - LEVEL_WEEKS)
    category_window = Window.partitionBy("job_category")
    level = avg(when(is_recent, count)).over(category_window)
    weeks_ahead = week_index - avg(when(is_recent, week_index)).over(category_window)
    slope = coalesce(
        regr_slope(when(is_history, count), week_index).over(category_window), lit(0.0)
    )
    forecast = greatest(level + TREND_DAMPING * slope * weeks_ahead, lit(0.0))
    return weekly_counts.withColumns(
        {"baseline_count": level, "forecast_count": forecast}
    ).filter(~is_history)


def posting_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_monday: date = date(2025, 9, 1),
    history_weeks: int = 43,
    horizon_weeks: int = 4,
) -> DataFrame:
    """Forecast weekly new postings per category, alongside the actual counts for the held-out weeks."""
    return forecast_volume(
        read_silver(spark, data_dir), first_monday, history_weeks, horizon_weeks
    )

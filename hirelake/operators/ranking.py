"""Ranking and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import materialize


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per input task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_per_key(df, keys, order_by, 1).drop("position")


def top(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the global top ``k`` rows with a 1-based ``position``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add the per-group cumulative sum (``running_total``) and overall sum (``group_total``) of ``weight``.

    Rows are range-partitioned by ``keys`` and ``order_by``, which must have no ties within a group. Each partition
    is summed independently and offset by the preceding partitions' totals, so the group-wide window processes only
    one row per partition. The partitions are materialized because their boundaries are sampled and would change
    on recomputation.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(partitioned, "slices")
    partition_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys)
    offsets = (
        materialized.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *partition_keys,
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = lookup_join(materialized, offsets, partition_keys, "inner")
    running_total = col("_offset") + F.sum(weight).over(running_window)
    return with_offsets.withColumn("running_total", running_total).drop(
        "_offset", "_slice"
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, for groups of any size. Empty ``keys`` numbers rows globally."""
    return (
        with_running_total(df, keys, order_by, lit(1))
        .drop("group_total")
        .withColumnRenamed("running_total", output_col)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles, ``mean`` and ``count`` of the non-null values in each group.

    Quantile ``p`` is linearly interpolated at position ``p * (count - 1)`` of the values in ascending order.
    """
    histogram = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    cumulative_counts = with_running_total(
        histogram, keys, [col(value_col)], col("count")
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_total") > position, col(value_col)))

    def interpolate_quantile(p: float) -> Column:
        position = (col("group_total") - 1) * p
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
        (F.sum(col(value_col) * col("count")) / F.sum("count")).alias("mean"),
        F.sum("count").alias("count"),
    )

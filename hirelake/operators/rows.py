"""General-purpose DataFrame and column helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, explode, from_json, inline, lit


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter, so it is evaluated twice for rows that pass.
    Spark does not push filters on a generator's output, and this generator emits exactly one row per input row.
    """
    return df.withColumn(output_col, explode(array(expr)))


def spread(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise coalesce into a few tasks by size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_with_total(values: Column) -> Column:
    """Explode an array with an extra null element, to count elements and their parent rows in one pass."""
    return explode(concat(values, array(lit(None))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_dimension_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Build the Cartesian product of the dimension values, so reports include combinations with no data."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return grid.select(*dimensions)


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan as a literal, so reading it needs no Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def string_array(values: Iterable[str]) -> Column:
    """Return an array literal typed as ``array<string>``, even when empty."""
    return lit(list(values)).cast("array<string>")

"""Join operators for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hirelake.operators.rows import spread

# Approximate number of rows per tile from each side of the join.
TILE_SIZE = 500

# Number of hash buckets used to prefilter keys, which caps the broadcast at about 200 MB.
NUM_HASH_BUCKETS = 1 << 23


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle, which
    is not the case for a table just aggregated by the same keys. Packing the join keys into a struct forces a
    separate shuffle. Spark's size check still decides whether to broadcast the table instead.
    """
    join_key = struct(*keys).alias("_keys")
    return (
        df.select("*", join_key)
        .join(lookup_df.select("*", join_key).drop(*keys), "_keys", how)
        .drop("_keys")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys may occur in ``keys_df``, without shuffling ``df``.

    Only the hash buckets populated by ``keys_df`` are broadcast. The false positive rate grows with the number of
    populated buckets, so downstream steps must still compare the keys.
    """
    bucket = pmod(xxhash64(*keys), lit(NUM_HASH_BUCKETS))
    return df.join(
        broadcast(keys_df.select(bucket.alias("_slot")).distinct()),
        bucket == F.col("_slot"),
        "left_semi",
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never gathers a whole group in one task."""
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys, "inner")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may be skewed on the same key.

    Each side must have the join keys and exactly one non-null value column. AQE detects skew from a join's input
    size, so it would leave a hot key's much larger output to one task. This join first counts the rows per key, then
    splits each key's matches into a grid of bounded tiles distributed across all tasks. Each row is replicated
    along one row or column of the grid, which for an unskewed key is a single tile.
    """
    (left_col,), (right_col,) = (side.drop(*keys).columns for side in (left, right))
    combined = left.unionByName(right, allowMissingColumns=True)
    grid_sizes = combined.groupBy(*keys).agg(
        *(
            ceil(count(col) / tile_size).alias(f"_{col}_lines")
            for col in (left_col, right_col)
        )
    )
    salted = lookup_join(
        combined,
        grid_sizes.filter(f"_{left_col}_lines > 0 AND _{right_col}_lines > 0"),
        keys,
        "inner",
    )
    for col in (left_col, right_col):
        num_buckets = F.col(f"_{col}_lines")
        hash_bucket = array(pmod(xxhash64(col), num_buckets))
        all_buckets = sequence(lit(0), num_buckets - 1)
        salted = salted.withColumn(
            f"_{col}_line",
            explode(when(isnull(col), all_buckets).otherwise(hash_bucket)),
        )

    tile_keys = [*keys, f"_{left_col}_line", f"_{right_col}_line"]
    tiles = (
        spread(salted, tile_keys)
        .groupBy(*tile_keys)
        .agg(*(collect_list(col).alias(col) for col in (left_col, right_col)))
    )
    return (
        tiles.withColumn(left_col, explode(left_col))
        .withColumn(right_col, explode(right_col))
        .select(*keys, left_col, right_col)
    )

"""Helpers for fitting a classifier on a sample of bounded size."""

import math
import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by the hash of ``key``.

    Large tables are downsampled first, so only a small multiple of ``max_rows`` rows is shuffled.
    """
    downsample_factor = max(1, math.floor(df.count() / (4 * max_rows)))
    return (
        df.where(pmod(xxhash64(key), lit(downsample_factor)) == 0)
        .orderBy(xxhash64(key))
        .limit(max_rows)
    )


def fit_on_executor(sample: DataFrame, fit_fn: Callable[[pa.Table], dict]) -> dict:
    """Run ``fit_fn`` on a bounded sample in a single task, collecting only the fitted arrays to the driver."""
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)
        sorted_table = table.sort_by([(name, "ascending") for name in schema.names])
        yield pa.record_batch({"model": [pickle.dumps(fit_fn(sorted_table))]})

    (row,) = sample.repartition(1).mapInArrow(
        fit_partition, "model binary"
    ).collect() or [None]
    return pickle.loads(row.model) if row else fit_fn(schema.empty_table())

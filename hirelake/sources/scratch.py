"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Its contents are deleted when the application exits."""
    root = _working_folder.get() or _application_folder(
        spark.sparkContext.applicationId, shared_folder(spark)
    )
    return f"{root}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, for reuse or to truncate its lineage.

    Unlike caching, this survives executor loss, and downstream joins are planned using the actual data size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``build``, then immediately delete any intermediate scratch data it wrote."""
    path = scratch_path(spark, prefix)
    with Folder(spark, path.rpartition("/")[0]).temporary(f"{prefix}-work") as work_dir:
        token = _working_folder.set(work_dir)
        try:
            df = build()
            df.write.parquet(path)
        finally:
            _working_folder.reset(token)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


@cache
def _application_folder(application_id: str, parent: str) -> str:
    return Folder(SparkSession.active(), parent).create_temporary(
        f"hirelake-{application_id}"
    )

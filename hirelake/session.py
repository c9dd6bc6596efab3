"""SparkSession setup with default settings tuned for these jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each streaming micro-batch has its own session. These two settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each overridden setting: its original value, followed by the active overrides, oldest first.
_conf_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, ``spark-submit`` determines the cluster and its size."""
    builder = SparkSession.builder.appName("hirelake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a setting that Spark only supports at session level, and restore it on exit.

    Overrides from concurrent jobs may exit in any order. The most recent active override takes precedence.
    """
    token = object()
    with _conf_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
        values = _conf_overrides.setdefault((spark, key), {None: previous_value})
        values[token] = str(value)
    try:
        yield
    finally:
        with _conf_lock:
            del values[token]
            *earlier_values, latest_value = values.values()
            if not earlier_values:
                del _conf_overrides[spark, key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)

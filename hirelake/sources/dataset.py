"""Readers for a dataset folder, which contains the jobs' input tables.

A table is either plain Parquet at ``<table>.parquet`` or managed by this library under ``<table>``, so the
ingestion output folder is also a valid dataset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.rows import union_all
from hirelake.sources.bronze import Bronze
from hirelake.sources.feeds import PORTAL, Feed
from hirelake.sources.files import Folder
from hirelake.sources.store import Table

TERMS_TABLE = "technology_terms"

# Schemas of the non-Bronze tables. Bronze schemas are defined by the feeds.
SCHEMAS = {
    "landing_files": "source_file string, source_platform string, file_modification_time timestamp, content string",
    "staged_files": "staged_path string, size_bytes bigint, modified_at timestamp",
    "staged_contents": "staged_path string, content string",
    "posting_reviews": (
        "review_id bigint, portal_job_id string, reviewed_at timestamp, "
        "language_label string, role_label string, states_pay boolean"
    ),
    TERMS_TABLE: "canonical_term string, match_pattern string",
    "dictionary_lines": "line_no bigint, line_text string",
    "exchange_rates": "currency string, rate_date date, dkk_per_unit double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = Table(spark, f"{data_dir}/{name}")
    if not table.exists() and Folder(spark, data_dir).find(f"{name}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return table.read()


def read_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current technology dictionary."""
    return read_table(spark, data_dir, TERMS_TABLE)


def read_bronze(spark: SparkSession, data_dir: str, feed: Feed = PORTAL) -> DataFrame:
    return Bronze(spark, data_dir, feed).read()


def read_captures(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = (PORTAL,)
) -> DataFrame:
    """Union the Bronze history of the given feeds into one DataFrame with the canonical schema."""
    return union_all(
        feed.canonical(read_bronze(spark, data_dir, feed)) for feed in feeds
    )

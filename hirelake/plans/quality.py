"""Data quality checks and row count reconciliation across layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, size

from hirelake.functions.origins import CAPTURE_METHODS, capture_method
from hirelake.operators.checks import AcceptedValues, NotNull, Unique, run_checks
from hirelake.operators.rows import union_all
from hirelake.plans.data_tests import raise_on_failures, run_data_tests
from hirelake.plans.marts import TAGS, build_marts, read_tagged, with_salary_range
from hirelake.plans.silver import SILVER_VIEW, read_silver
from hirelake.sources.dataset import read_bronze, read_terms
from hirelake.sources.feeds import PORTAL
from hirelake.sources.scratch import materialize

RAW_CHECKS = (
    *map(NotNull, PORTAL.fields),
    Unique("portal_job_id"),
    Unique("source_file,portal_job_id"),
    AcceptedValues("source_platform", (PORTAL.platform,)),
    AcceptedValues("capture_method", CAPTURE_METHODS),
)


def check_bronze(bronze: DataFrame) -> DataFrame:
    """Run ``RAW_CHECKS`` on the main source's Bronze rows."""
    with_capture_method = bronze.withColumn(
        "capture_method", capture_method(col("source"))
    )
    return run_checks({"bronze": with_capture_method}, {"bronze": RAW_CHECKS}).drop(
        "relation"
    )


def count_layers(bronze: DataFrame, tagged_silver: DataFrame) -> DataFrame:
    """Compute one row of counts from a column-pruned scan of Bronze and a single pass over tagged Silver."""
    bronze_counts = bronze.agg(
        count("*").alias("raw_rows"),
        count_distinct("source_file").alias("file_count"),
        count_distinct("title").alias("title_count"),
        count("portal_job_id").alias("keyed_rows"),
        count_distinct("portal_job_id").alias("posting_count"),
    )
    silver_counts = with_salary_range(tagged_silver).agg(
        count("*").alias("kept_rows"),
        count("salary_range_raw").alias("salary_rows"),
        count_if(size(TAGS) > 0).alias("tagged_rows"),
        count("posted_date").alias("dated_rows"),
    )
    combined_counts = union_all([bronze_counts, silver_counts])
    return combined_counts.agg(
        *(F.max(name).alias(name) for name in combined_counts.columns)
    )


def quality_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build Silver and the marts and run all data tests. If ``strict``, a failure raises ``DataTestError``.

    One row per test, with its failure count: null rows, duplicate values or values outside the accepted list.
    """
    silver = materialize(read_silver(spark, data_dir), "silver")
    terms = read_terms(spark, data_dir)
    report = run_data_tests(
        {SILVER_VIEW: silver, **build_marts(silver, terms), "technology_terms": terms}
    )
    if strict:
        report = materialize(report, "data-tests")
        raise_on_failures(report)
    return report


def raw_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw Bronze for nulls, duplicate keys and unknown labels that are not visible in Silver.

    One row per check. ``failures`` counts offending values, or rows for a null check, and ``failing_rows`` counts
    the rows that contain them.
    """
    return check_bronze(read_bronze(spark, data_dir))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, files, titles and postings in Bronze, and the postings that reach Silver and each mart."""
    return count_layers(read_bronze(spark, data_dir), read_tagged(spark, data_dir))

"""Tests for the query plan properties that jobs rely on to handle large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, count, when

from hirelake.jobs import JOBS
from hirelake.operators.joins import with_group_totals
from hirelake.plans.marts import build_salaries, read_tagged


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_silver_tags_and_salaries_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, sample_data, plan_of
):
    operators = steps(plan_of(build_salaries(read_tagged(spark, sample_data))))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not [
        operator for operator in operators if "Join" in operator or "Python" in operator
    ]


def test_clean_postings_applies_group_limit_before_shuffle(spark, sample_data, plan_of):
    plan = plan_of(JOBS["clean_postings"](spark, sample_data))
    assert steps(plan).index("WindowGroupLimit") < steps(plan).index("Exchange")
    assert "PushedFilters: [IsNotNull(portal_job_id)]" in plan


@pytest.mark.parametrize(
    "name",
    ["title_review", "posting_lifetimes", "source_freshness", "snapshot_listing"],
)
def test_reports_prune_unused_text_columns(spark, sample_data, plan_of, name):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: .*", plan_of(JOBS[name](spark, sample_data)))
    )
    assert (
        read_schemas
        and "description" not in read_schemas
        and "content" not in read_schemas
    )


def test_title_report_does_not_shuffle_description(spark, sample_data, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*",
        plan_of(JOBS["title_rule_accuracy"](spark, sample_data)),
    )
    assert shuffle_inputs and "description#" not in " ".join(shuffle_inputs)


def test_group_totals_use_aqe_skew_join(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    totals = with_group_totals(df, ["key"], count("*").alias("members"))
    assert len(totals.collect()) == 60_000
    assert "skew=true" in plan_of(totals)

"""Tests for reports with no exact SQL equivalent, using brute-force results or error bounds."""

import math
import re
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest

from hirelake.functions.dates import utc_datetime
from hirelake.plans import estimates
from hirelake.plans.seekers import skills_to_learn
from tests.comparing import rows, run_sql
from tests.datasets import write_dataset


@pytest.fixture(params=["awkward_data", "sample_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql_records(name, data_dir):
    return run_sql(name, data_dir).to_pylist()


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql_records("main_captures", data_dir):
        if row["origin_site"] is not None and row["scraped_date"]:
            for group_key in product(
                [row["origin_site"], None], [row["scraped_date"].replace(day=1), None]
            ):
                groups[group_key].append(row)
    actual = rows(estimates.approx_distinct_postings(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        group_key: len(members) for group_key, members in groups.items()
    }
    for site, month, _, *estimated in actual:
        exact = [
            len({row[column] for row in groups[site, month]} - {None})
            for column in ("external_job_id", "employer")
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    captures_by_posting = defaultdict(list)
    lags = defaultdict(list)
    for row in run_sql_records("main_captures", data_dir):
        captures_by_posting[row["external_job_id"]].append(row)
    captures_by_posting.pop(None, None)
    for captures in captures_by_posting.values():
        latest = min(captures, key=lambda row: row["precedence"])
        if day := latest["posted_date"]:
            lag = min(row["_ingested_at"] for row in captures) - utc_datetime(
                day.year, day.month, day.day
            )
            lags[latest["origin_site"]].append(lag.total_seconds() / 3600)
    actual = rows(estimates.approx_capture_lag(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        site: len(hours) for site, hours in lags.items()
    }
    for site, n, *quantiles in actual:
        for p, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            allowed = sorted(lags[site])[
                max(math.floor((p - 0.005) * n), 1) - 1 : math.ceil((p + 0.005) * n) + 1
            ]
            assert allowed[0] - 1e-9 <= estimate <= allowed[-1] + 1e-9


def test_dominant_values_occur_in_at_least_one_percent_of_rows(spark, data_dir):
    bronze = pq.read_table(f"{data_dir}/portal_captures.parquet")
    expected = [
        (column, value, count)
        for column in ("portal_job_id", "company", "title", "location")
        for value, count in Counter(bronze[column].drop_null().to_pylist()).items()
        if count * 100 >= bronze.num_rows
    ]
    assert rows(estimates.approx_dominant_values(spark, data_dir)) == sorted(expected)

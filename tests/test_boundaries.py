"""Boundary-value tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from hirelake.plans import employers, history, monitoring, salaries
from hirelake.plans.dictionary import suggest_terms
from hirelake.plans.marts import build_salaries
from hirelake.plans.silver import build_silver
from hirelake.plans.versions import build_history, slice_bounds, with_slice
from tests.comparing import rows, values
from tests.datasets import START, make_capture, captures, table, terms


@pytest.fixture
def silver(spark):
    return lambda *input_rows: build_silver(captures(spark, *input_rows))


def format_posted_date(offset_days):
    return f"{START + timedelta(days=offset_days):%d %B %Y}"


def test_freshness_status_changes_just_after_each_threshold(spark):
    check_times = [
        START + timedelta(hours=hours, seconds=seconds)
        for hours in (26, 50)
        for seconds in (0.9, 1)
    ]
    report_df = monitoring.check_freshness(
        {"portal": table(spark, "portal_captures", [make_capture(None)])}, check_times
    )
    assert [status for _, status in rows(report_df, "checked_at", "status")] == [
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_drift_requires_rate_change_above_ten_percentage_points(spark):
    null_keys_by_day = {0: 2, 7: 3, 70: 2, 77: 4}
    input_rows = [
        make_capture(None if i < null_count else "a", day)
        for day, null_count in null_keys_by_day.items()
        for i in range(10)
    ]
    report_df = monitoring.weekly_fault_rates(captures(spark, *input_rows)).filter(
        "metric = 'null_key'"
    )
    assert [
        rest for _, *rest in rows(report_df, "week_start", "baseline_rate", "is_drift")
    ] == [
        [None, False],
        [0.2, False],
        [None, False],
        [0.2, True],
    ]


def test_history_tracks_versions_within_and_across_hours(spark):
    description_by_minute = {
        0: "a",
        10: "a",
        20: None,
        70: None,
        130: None,
        140: "a",
        150: "",
        200: "a",
    }
    input_rows = [
        make_capture("hot", uploaded=minute / 1440, description=text)
        for minute, text in description_by_minute.items()
    ]
    actual = rows(
        build_history(captures(spark, *input_rows)),
        "version_no",
        "description",
        "upload_count",
        "valid_to",
    )
    expected_valid_to = [
        *(START + timedelta(minutes=minute) for minute in (20, 140, 150, 200)),
        None,
    ]
    assert actual == list(
        zip(
            [1, 2, 3, 4, 5],
            ["a", None, "a", "", "a"],
            [2, 3, 1, 1, 1],
            expected_valid_to,
            strict=True,
        )
    )


def test_only_long_employer_names_are_merged_at_edit_distance_one(silver):
    expected = {
        "abcdefghij": "abcdefghij",
        "abcdefghi🚀": "abcdefghij",
        "xabcdefghij ApS": "abcdefghij",
        "abcdefghi": "abcdefghi",
        "abcdefghx": "abcdefghx",
        "abcedfghij": "abcedfghij",
    }
    merged_df = employers.merge_spellings(
        silver(*(make_capture(name, company=name) for name in expected))
    )
    assert dict(rows(merged_df, "employer", "canonical_employer")) == expected


def test_suggested_terms_are_new_frequent_and_not_in_dictionary(spark, silver):
    texts = ["Tool python ab 3dx usual rare"] * 4 + ["tool, TOOL, python ab 3dx usual"]
    recent_rows = [
        make_capture(f"new {i}", description=text) for i, text in enumerate(texts)
    ]
    silver_df = silver(
        *recent_rows,
        make_capture("old", description="usual", date=format_posted_date(-1)),
    )
    result_df = suggest_terms(
        silver_df, terms(spark, python="pyth"), (START.date(), START.date())
    )
    assert rows(result_df) == [("tool", 5, 0, 2.0)]


def test_conversion_uses_latest_valid_exchange_rate(spark, silver):
    rate_by_day = {0: 7.0, 1: None, 2: float("nan"), 3: -1.0, 5: 8.0}
    rates = [
        {
            "currency": "EUR",
            "rate_date": START.date() + timedelta(days=day),
            "dkk_per_unit": rate,
        }
        for day, rate in rate_by_day.items()
    ]
    silver_df = silver(
        *(
            make_capture(str(days), date=format_posted_date(days), description="€1-2")
            for days in (-1, 4, 5, 900)
        )
    )
    converted_df = salaries.convert_to_dkk(
        build_salaries(silver_df), table(spark, "exchange_rates", rates)
    )
    assert dict(rows(converted_df, "external_job_id", "high_dkk")) == {
        "-1": None,
        "4": 14.0,
        "5": 16.0,
        "900": 16.0,
    }


def test_pay_premium_is_relative_to_peer_group(spark, silver):
    postings = [
        ("Senior", "900k-900k", "spark"),
        ("Junior", "300k-300k", "sql"),
        ("Junior", "400k-600k", "dbt"),
    ]
    silver_df = silver(
        *(
            make_capture(tool, level=level, description=f"DKK {band} {tool}")
            for level, band, tool in postings
        )
    )
    converted_df = salaries.convert_to_dkk(
        build_salaries(silver_df), table(spark, "exchange_rates", [])
    )
    terms_df = table(
        spark,
        "technology_terms",
        [{"canonical_term": term, "match_pattern": term} for *_, term in postings],
    )
    result_df = salaries.pay_premiums(converted_df, terms_df)
    assert dict(rows(result_df, "canonical_term", "premium")) == {
        "spark": 0.0,
        "sql": -0.25,
        "dbt": 0.25,
    }


def test_survival_estimate_censors_postings_that_may_still_be_open(spark):
    capture_days = {
        "one day": (0, 0),
        "still up": (98, 140),
        "three days": (0, 2),
        "four days": (0, 3),
        "too new": (100, 103),
    }
    captures_df = captures(
        spark,
        *(
            make_capture(job_id, day)
            for job_id, days in capture_days.items()
            for day in days
        ),
    )
    survival_df = history.estimate_survival(
        captures_df, closed_before=START.date() + timedelta(days=100)
    )
    assert rows(survival_df.drop("job_category")) == [
        (1, 4, 1, 0.75),
        (2, 3, 0, 0.75),
        (3, 2, 1, 0.375),
        (4, 1, 1, 0.0),
    ]


def test_description_is_flagged_as_lost_below_half_its_earlier_length(spark):
    latest_descriptions = {"half": "12345", "stub": "1234", "gone": None}
    input_rows = [
        make_capture(job_id, description="1234567890") for job_id in latest_descriptions
    ]
    input_rows += [
        make_capture(job_id, 1, description=text)
        for job_id, text in latest_descriptions.items()
    ]
    assert values(
        history.find_lost_descriptions(captures(spark, *input_rows)), "external_job_id"
    ) == ["gone", "stub"]


def test_uploads_within_one_hour_are_sliced_evenly(spark):
    uploads_df = captures(
        spark, *(make_capture("hot", uploaded=second / 86_400) for second in range(800))
    )
    slice_sizes = values(
        with_slice(uploads_df, slice_bounds(uploads_df)).groupBy("slice").count(),
        "count",
    )
    assert len(slice_sizes) >= 8 and max(slice_sizes) <= 130

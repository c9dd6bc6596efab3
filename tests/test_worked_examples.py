"""End-to-end job tests that check edge cases on small synthetic datasets against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from hirelake.functions.dates import utc_datetime
from hirelake.jobs import JOBS
from tests.comparing import rows
from tests.datasets import START, make_capture, term_rows, write_dataset

MARCH, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (3, 4, 5, 6))
DANISH = "æø" * 5


@pytest.fixture
def job(spark, tmp_path):
    def run(name, *portal, network=(), **parameters):
        terms = term_rows({term: rf"\b{term}\b" for term in ("python", "sql")})
        dataset_dir = write_dataset(
            tmp_path,
            portal_captures=portal,
            network_captures=network,
            technology_terms=terms,
        )
        return JOBS[name](spark, dataset_dir, **parameters)

    return run


def uploaded_at(timestamp: datetime) -> dict:
    return {"file_modification_time": timestamp}


def test_market_cube_distinguishes_null_site_from_rollup_total(job):
    cube_df = job(
        "market_cube",
        make_capture("a", source="x", description="€1-2"),
        make_capture("b"),
        make_capture("c", company=None),
    )
    result_df = cube_df.filter("rolled_up IN (11, 15)").drop(
        "job_category", "language_guess", "month_start"
    )
    assert rows(result_df) == [
        (11, "x", 1, 1, 1, 1.0),
        (11, None, 2, 1, 0, 0.0),
        (15, None, 3, 1, 1, 1 / 3),
    ]


def test_employer_momentum_includes_two_inactive_months_and_allows_tied_ranks(job):
    postings = [
        ("A", "31 August 2025"),
        ("A", "1 August 2025"),
        ("B", "1 September 2025"),
        (None, "1 September 2025"),
    ]
    result_df = job(
        "employer_momentum",
        *(
            make_capture(str(posting), company=posting[0], date=posting[1])
            for posting in postings
        ),
    )
    assert [
        (employer, month.month, *rest) for employer, month, *rest in rows(result_df)
    ] == [
        ("A", 9, 0, -2, 2, 2),
        ("A", 10, 0, 0, 2, 1),
        ("B", 9, 1, 1, 1, 1),
        ("B", 10, 0, -1, 1, 1),
        ("B", 11, 0, 0, 1, 1),
    ]


def test_employer_profiles_break_ties_by_name_and_deduplicate_captures(job):
    analyst_capture = make_capture(
        "b",
        title="Data Analyst",
        description=f"SQL €1-2 {DANISH}",
        date=None,
        source="x",
    )
    sparse_capture = make_capture("c", company="Quiet", description=None, date=None)
    assert rows(
        job(
            "employer_profiles",
            make_capture("a"),
            make_capture("a", 1),
            analyst_capture,
            sparse_capture,
        )
    ) == [
        (
            "Northwind",
            2,
            START.date(),
            START.date(),
            1,
            "data_analyst",
            0.5,
            0.5,
            ["python", "sql"],
        ),
        ("Quiet", 1, None, None, 0, "data_engineer", 0.0, 0.0, []),
    ]


def test_distribution_drift_requires_previous_month_and_treats_null_as_category(job):
    # The two sites have shares of 0.75 and 0.25 in March, reversed in April. May has no postings.
    result_df = job(
        "distribution_drift",
        make_capture("march", 22, source="x"),
        make_capture("april", 23),
        make_capture("june", 90),
    )
    assert rows(result_df) == [
        ("job_category", APRIL, 1, 1, 0.0),
        ("language_guess", APRIL, 1, 1, 0.0),
        ("origin_site", APRIL, 1, 2, pytest.approx(math.log(3))),
    ]


def test_staleness_gap_thresholds_are_exclusive(job):
    upload_times = [START + timedelta(hours=hours) for hours in (0, 26, 76)] + [
        START + timedelta(hours=126, microseconds=1)
    ]
    result_df = job(
        "staleness_gaps",
        *(make_capture(None, **uploaded_at(timestamp)) for timestamp in upload_times),
    )
    assert rows(result_df, "last_upload", "gap_seconds", "error_at", "status") == [
        (upload_times[1], 180_000, None, "warn"),
        (upload_times[2], 180_000, upload_times[2] + timedelta(hours=50), "error"),
    ]


def test_feed_backfill_uses_uploads_strictly_before_month_start(job):
    danish_capture = make_capture(
        "a", description=DANISH, **uploaded_at(utc_datetime(2026, 4, 1))
    )
    result_df = job(
        "feed_backfill",
        danish_capture,
        make_capture("a", title="Chef", **uploaded_at(utc_datetime(2026, 6, 30, 23))),
    )
    assert result_df.count() == 72
    assert rows(result_df.filter("posting_count > 0")) == [
        (MAY, "data_engineer", 1, 1),
        (JUNE, "data_engineer", 1, 1),
    ]


def test_open_postings_date_range_is_inclusive(job):
    result_df = job(
        "open_postings_daily",
        make_capture("long", 0),
        make_capture("long", 3),
        make_capture("brief", 1),
    )
    assert [row[2:] for row in rows(result_df)] == [
        (1, 1, 0),
        (2, 1, 1),
        (1, 0, 0),
        (1, 0, 1),
    ]


def test_late_snapshot_audit_detects_out_of_order_uploads(job):
    out_of_order_captures = [
        make_capture("hidden", 1),
        make_capture("hidden", 0, 9, title="Chef"),
        make_capture("same", 5),
        make_capture("same", 0, 9),
    ]
    result_df = job(
        "late_snapshot_audit",
        *out_of_order_captures,
        make_capture("in order", 0, 9),
        make_capture("in order", 0),
    )
    assert [(key, *rest) for key, _, _, *rest in rows(result_df)] == [
        ("hidden", 1, True, True),
        ("same", 5, False, False),
    ]


def test_poll_cursor_misses_late_arriving_and_undated_postings(job):
    late_upload = uploaded_at(utc_datetime(2026, 7, 15, 10))
    missed_captures = [
        make_capture("a", 9, **late_upload),
        make_capture("b", 10, **late_upload),
        make_capture("c", source_file="/latest.json", **late_upload),
    ]
    result_df = job(
        "poll_missed_postings",
        make_capture("read", 10),
        make_capture("next poll", 11, **late_upload),
        *missed_captures,
    )
    assert rows(result_df, "external_job_id", "reason") == [
        ("a", "backfill"),
        ("b", "same_day"),
        ("c", "undated"),
    ]


def test_technology_trends_count_untagged_postings_and_skip_empty_months(job):
    captures = [
        make_capture("a"),
        make_capture("b", description=""),
        make_capture("c", date="1 May 2026"),
    ]
    result_df = job(
        "technology_trends",
        *captures,
        make_capture("d", description="", date="1 June 2026"),
        make_capture("e", date=None),
    )
    assert rows(
        result_df.filter("canonical_term = 'python'").drop("canonical_term")
    ) == [
        (MARCH, 1, 0.5, None, 0.5),
        (MAY, 1, 1.0, None, 2 / 3),
        (JUNE, 0, 0.0, 1.0, 0.5),
    ]


def test_technology_pairs_compute_lift_over_tagged_postings(job):
    captures = (
        make_capture(text, description=text)
        for text in ("SQL Python SQL", "Python", "SQL", "sql", "neither")
    )
    assert rows(job("technology_pairs", *captures)) == [
        ("python", "sql", 1, 2, 3, pytest.approx(4 / 6), 0.25)
    ]


def test_top_technologies_normalize_seniority_and_break_ties_by_name(job):
    captures = [
        make_capture("a", level=" SENIOR", description="SQL Python"),
        make_capture("b", level="senior", description=""),
    ]
    assert rows(
        job(
            "category_top_technologies",
            *captures,
            make_capture("c", level=" ", description="SQL"),
            k=1,
        )
    ) == [
        ("data_engineer", "senior", 1, "python", 1, 0.5),
        ("data_engineer", "unknown", 1, "sql", 1, 1.0),
    ]


def test_emerging_technologies_count_only_existing_employers_as_adopters(job):
    existing_employer_captures = [
        make_capture("a", description="SQL", date="31 May 2026"),
        make_capture("b", date="1 June 2026"),
    ]
    new_employer_captures = [
        make_capture("c", company="New", date="31 August 2026"),
        make_capture("d", company="Later", date="1 September 2026"),
    ]
    result_df = job(
        "emerging_technologies", *existing_employer_captures, *new_employer_captures
    )
    assert rows(result_df) == [("python", 0, 2, 1, 1.0, 1), ("sql", 1, 0, 0, 0.0, 2)]


def test_posting_search_scores_term_frequency_and_ignores_case(job):
    # All three documents have four tokens, so length normalization has no effect. Two contain the query term.
    captures = [
        make_capture("once", description="Øl kegs"),
        make_capture("twice", description="øl, ØL"),
    ]
    result_df = job(
        "posting_search",
        *captures,
        make_capture("never", description="øls 1"),
        searches=["ØL øl", "", "absent"],
    )
    assert rows(result_df, "position", "external_job_id", "score") == [
        (1, "twice", pytest.approx(math.log(1.6) * 4.4 / 3.2)),
        (2, "once", pytest.approx(math.log(1.6))),
    ]

"""End-to-end CLI tests covering a deployment's daily runs, from staged files to query results."""

from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hirelake.cli import main
from hirelake.jobs import JOBS
from tests.datasets import make_record, write_snapshot


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")


@pytest.fixture(scope="module")
def hirelake(spark, home):
    """Provide a function that runs a command with the named deployment directories and returns its rows, or None on failure."""
    run_ids = count()

    def run_command(command, dir_names, *extra_args):
        result_path = home / f"result-{next(run_ids)}"
        exit_code = main(
            [
                command,
                *extra_args,
                *(f"--{name}={home / name}" for name in dir_names.split()),
                f"--to={result_path}",
            ]
        )
        return None if exit_code else pq.read_table(result_path).to_pylist()

    return run_command


@pytest.fixture(scope="module", autouse=True)
def first_day(hirelake, home):
    postings = [
        make_record("a", location="Aarhus", remote=True),
        make_record("b", description="SQL"),
        make_record("c", title="Chef"),
    ]
    write_snapshot(home / "staging/portal/2026-03-09.json", postings)
    card = {"job_id": "a", "card_text": "Data Engineer\nNorthwind\nAarhus"}
    write_snapshot(home / "staging/network/2026-03-09.json", card)
    assert hirelake("refresh", "landing state output") is None
    assert len(hirelake("upload", "staging landing")) == 2
    assert len(hirelake("load-dictionary", "state")) == 54
    summary = hirelake(
        "refresh",
        "landing state output",
        "--evolve",
        "--platforms",
        "portal",
        "network",
    )
    assert {"relation": "evaluation_feed", "row_count": 3, "failed_tests": 0} in summary


def test_published_tables_can_be_tested_polled_and_queried(hirelake, capsys):
    assert [test["passed"] for test in hirelake("test", "state output")] == [True] * 17
    assert len(hirelake("poll", "output", "--cursor=2026-03-08")) == 3
    assert "Next cursor: 2026-03-09" in capsys.readouterr().out
    assert hirelake("sql", "state output", "SELECT count(remote) AS n FROM bronze") == [
        {"n": 1}
    ]
    assert [
        row["external_job_id"]
        for row in hirelake("ask", "state output", "Which jobs mention SQL?")
    ] == ["b"]
    actual = hirelake(
        "sql", "state output", "SELECT DISTINCT typeof(remote) AS type FROM bronze"
    )
    assert actual == [{"type": "boolean"}]
    assert [row["external_job_id"] for row in hirelake("search", "output", "sql")] == [
        "b"
    ]
    assert len(hirelake("check", "staging")) == 2
    assert hirelake("ask", "state output", "Will it rain?") is None


def test_freshness_warns_and_then_fails(hirelake):
    def check_freshness_after(hours):
        return hirelake(
            "freshness",
            "state",
            f"--now={datetime.now(timezone.utc) + timedelta(hours=hours)}",
        )

    assert (
        check_freshness_after(1)[0]["status"],
        check_freshness_after(30)[0]["status"],
        check_freshness_after(60),
    ) == ("pass", "warn", None)


def test_streams_process_newly_ingested_records(hirelake, home):
    assert hirelake("follow", "state output", "pairs") == [
        {"portal_job_id": "a", "network_job_id": "a"}
    ]
    assert len(hirelake("follow", "state output", "alerts", "--watch", "python")) == 1
    write_snapshot(
        home / "landing/portal/2026-03-10.json",
        [make_record("a"), make_record("d"), make_record(None)],
    )
    assert [
        file["count"] for file in hirelake("ingest", "landing state", "--gate")
    ] == [2]
    assert len(hirelake("follow", "state output", "alerts", "--watch", "python")) == 2


def test_platforms_can_be_added_to_and_removed_from_streaming_table(hirelake):
    def count_captures(*platforms):
        sessions = hirelake(
            "follow", "state output", "spells", "--platforms", *platforms
        )
        return sum(session["capture_count"] for session in sessions)

    portal_count = count_captures("portal")
    assert (
        count_captures("portal", "network")
        == count_captures("network")
        == portal_count + 1
    )


def test_jobs_run_on_state_directory_with_parameters(hirelake, home):
    def run_job(*params):
        return hirelake(
            "run",
            "",
            "employer_momentum",
            f"--data={home / 'state'}",
            *(f"--set={param}" for param in params),
        )

    monthly_rows = run_job("first_month=2026-04-01", "last_month=2026-04-01")
    assert [(row["employer"], row["month_start"]) for row in monthly_rows] == [
        ("Northwind", date(2026, 4, 1))
    ]
    assert run_job("first_month=soon") is None
    assert run_job("colour=red") is None


def test_last_month_is_relative_to_now_option(hirelake, home):
    def run_as_of(run_date):
        return hirelake(
            "run",
            "",
            "top_employers_last_month",
            f"--data={home / 'state'}",
            f"--now={run_date}",
        )

    assert (len(run_as_of("2026-04-30")), len(run_as_of("2026-05-01"))) == (1, 0)


def test_jobs_are_listed_and_described(capsys):
    assert main(["jobs"]) == 0
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    assert main(["jobs", "postings_with_terms"]) == 0
    assert "required=databricks,python" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []

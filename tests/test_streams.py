"""Tests for streaming tables, covering late-arriving data, incremental runs and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from hirelake.jobs import JOBS
from hirelake.sources.bronze import Bronze
from hirelake.sources.dataset import read_terms
from hirelake.sources.feeds import FEEDS, PORTAL
from hirelake.streaming.activity import follow_spells, monitor_ingestion
from hirelake.streaming.alerts import pair_sources, send_technology_alerts
from hirelake.streaming.batches import (
    process_available_batches,
    replay_captures,
    stream_captures,
)
from tests.comparing import assert_equals_sql, rows, run_sql, values
from tests.datasets import make_capture, make_network_capture, table, terms

WATCHED = ("databricks", "python", "agent_wharf")


@pytest.fixture
def after(spark, tmp_path):
    """Return a helper that appends rows to Bronze, reruns a streaming job and reads its output table."""

    def run(job, *new_rows):
        bronze_tables = [Bronze(spark, str(tmp_path), feed) for feed in FEEDS]
        for bronze in bronze_tables:
            if feed_rows := [
                row
                for row in new_rows
                if row["source_platform"] == bronze.feed.platform
            ]:
                bronze.captures.append(
                    table(spark, bronze.feed.bronze_name, feed_rows).coalesce(1)
                )
        return job(stream_captures(bronze_tables), str(tmp_path / "job")).read()

    return run


def assert_one_alert_per_trigger(alerts, data_dir):
    triggers = {
        tuple(row.values()) for row in run_sql("alert_triggers", data_dir).to_pylist()
    }
    sent_alerts = rows(alerts, "external_job_id", "canonical_term", "source_file")
    assert set(sent_alerts) <= triggers
    assert [alert[:2] for alert in sent_alerts] == sorted(
        {trigger[:2] for trigger in triggers}
    )


def test_late_snapshot_merges_two_listing_spells(after):
    assert values(
        after(
            follow_spells,
            make_capture("a", 0),
            make_capture("a", 60),
            make_capture("a", 60),
        ),
        "capture_count",
    ) == [1, 2]
    assert values(
        after(follow_spells, make_capture("a", 30), make_capture("a", -31)),
        "capture_count",
    ) == [1, 4]


def test_same_id_has_separate_listing_spells_per_platform(after):
    assert values(
        after(follow_spells, make_capture("a"), make_network_capture("a")),
        "source_platform",
    ) == ["network", "portal"]


def test_alert_is_sent_once_and_never_retracted(spark, after):
    def send_alerts(captures, state_dir):
        return send_technology_alerts(
            captures,
            terms(spark, python="python", sql="sql"),
            ["python", "none"],
            state_dir,
        )

    initial_alerts = rows(
        after(
            send_alerts,
            make_capture("a", description="Python, SQL"),
            make_capture("b", title="Chef"),
        )
    )
    assert initial_alerts == [
        ("a", "portal", "python", "/landing/portal/scan_2026-03-09.json")
    ]
    assert (
        rows(
            after(
                send_alerts,
                make_capture("a", -1),
                make_capture("a", 1, description="Nothing"),
            )
        )
        == initial_alerts
    )


def test_cross_source_pair_is_appended_once_both_sides_arrive(after):
    assert (
        rows(
            after(
                pair_sources,
                make_capture("p", 0, location=" AARHUS"),
                make_network_capture("early", 10),
            )
        )
        == []
    )
    assert rows(
        after(
            pair_sources,
            make_network_capture("n", 3),
            make_network_capture("too late", 3.001),
        )
    ) == [("p", "n")]
    late_rows = [make_capture("p", 7, location="Aarhus"), make_network_capture("n", 1)]
    assert rows(after(pair_sources, *late_rows)) == [("p", "early"), ("p", "n")]


def test_stream_ignores_uncommitted_writes(spark, tmp_path, after, crash):
    crash("portal_captures", after_commit=False)
    with pytest.raises(OSError, match="simulated"):
        after(follow_spells, make_capture("lost"))
    assert values(after(follow_spells, make_capture("kept")), "external_job_id") == [
        "kept"
    ]


def test_history_is_replayed_in_multiple_micro_batches(spark, tmp_path, awkward_data):
    batch_sizes = []
    process_available_batches(
        replay_captures(spark, awkward_data),
        str(tmp_path),
        lambda batch, _label: batch_sizes.append(batch.count()),
    )
    assert (
        len(batch_sizes) > 1
        and sum(batch_sizes) == run_sql("main_captures", awkward_data).num_rows
    )


@pytest.mark.parametrize(
    ("statement", "job", "feeds", "crashing_table", "after_commit"),
    [
        ("stream_listing_spells", follow_spells, [PORTAL], "spells", True),
        ("stream_ingest_monitor", monitor_ingestion, FEEDS, "metrics", True),
        ("stream_cross_source_pairs", pair_sources, FEEDS, "sightings", True),
    ],
)
def test_result_is_unchanged_after_crash_and_restart(
    spark,
    tmp_path,
    awkward_data,
    crash,
    statement,
    job,
    feeds,
    crashing_table,
    after_commit,
):
    captures = replay_captures(spark, awkward_data, feeds)
    crash(crashing_table, after_commit=after_commit, on_write=2)
    with pytest.raises(StreamingQueryException, match="simulated"):
        job(captures, str(tmp_path))
    result = job(captures, str(tmp_path)).read()
    assert_equals_sql(
        result.drop("source_platform") if job is follow_spells else result,
        statement,
        awkward_data,
    )


def test_restart_does_not_duplicate_alerts(spark, tmp_path, awkward_data, crash):
    args = (
        replay_captures(spark, awkward_data),
        read_terms(spark, awkward_data),
        WATCHED,
        str(tmp_path),
    )
    crash("alerts", after_commit=True, on_write=2)
    with pytest.raises(StreamingQueryException, match="simulated"):
        send_technology_alerts(*args)
    assert_one_alert_per_trigger(send_technology_alerts(*args).read(), awkward_data)


@pytest.mark.parametrize("dataset", ["sample_data", "empty_data"])
def test_each_trigger_produces_one_alert(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_one_alert_per_trigger(
        JOBS["stream_technology_alerts"](spark, data_dir), data_dir
    )

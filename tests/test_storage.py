import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnull

from hirelake.sources.files import Marker
from hirelake.sources.lease import (
    AlreadyRunningError,
    LeaseLostError,
    check_lease,
    exclusive_run,
)
from hirelake.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    shared_folder,
)
from hirelake.sources.store import IS_DELETED, KeyedTable, Table
from tests.comparing import rows, values


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.append(spark.range(2), "batch 1/2") == table.append(
        spark.range(9), "batch 1/2"
    )
    table.append(spark.range(1), "another")
    assert values(table.read(), "id") == [0, 0, 1]


def test_uncommitted_write_is_not_visible(spark, tmp_path, crash):
    table = Table(spark, str(tmp_path / "numbers"))
    table.replace(spark.range(1))
    crash("numbers", after_commit=False)
    with pytest.raises(OSError, match="simulated"):
        table.replace(spark.range(5))
    assert (values(table.read(), "id"), table.superseded()) == ([0], [])
    table.append(spark.range(1))
    assert len(table.superseded()) == 1


def test_replace_preserves_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    first_commit = table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.select((col("id") + 10).alias("id")))
    assert (values(snapshot, "id"), values(table.read(), "id")) == ([0, 1], [10, 11])
    assert table.superseded() == [first_commit.path]


def test_merge_inserts_updates_and_deletes_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"]), {}
    table.compact_after = 2
    for batch in [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {None: 4},
        {"a": 5, "b": None, "never": None},
        {"a": 6},
    ]:
        changes = spark.createDataFrame(batch.items(), "key string, v int").withColumn(
            IS_DELETED, isnull("v")
        )
        change_feed = table.changes(table.merge(changes), "v")
        assert set(
            rows(
                change_feed.select("key", "before.v", change_feed.after.v.alias("new"))
            )
        ) == {(key, expected.get(key), value) for key, value in batch.items()}
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert dict(rows(table.read())) == expected
    assert table.superseded()


def test_only_one_run_holds_the_lease(spark, tmp_path):
    with exclusive_run(spark, str(tmp_path), lease_seconds=3), pytest.raises(
        AlreadyRunningError
    ):
        with exclusive_run(spark, str(tmp_path), wait_seconds=1):
            pass
    with exclusive_run(spark, str(tmp_path)):
        pass


def test_concurrent_runs_acquire_lease_sequentially(spark, tmp_path):
    events = []

    def run(_):
        with exclusive_run(spark, str(tmp_path)) as waited:
            events.append("in")
            time.sleep(0.5)
            events.append("out")
        return waited

    with ThreadPoolExecutor(4) as pool:
        assert sum(pool.map(run, range(4))) >= 3
    assert events == ["in", "out"] * 4


def test_lease_survives_one_failed_renewal(spark, tmp_path, monkeypatch):
    original_renew, renewals = Marker.renew, count()

    def fail_once(marker):
        if next(renewals) == 1:
            raise OSError("simulated outage")
        original_renew(marker)

    monkeypatch.setattr(Marker, "renew", fail_once)
    with exclusive_run(spark, str(tmp_path), lease_seconds=4):
        time.sleep(4.5)
        check_lease(f"{tmp_path}/table")
        with pytest.raises(AlreadyRunningError), exclusive_run(
            spark, str(tmp_path), lease_seconds=4, wait_seconds=0
        ):
            pass


def test_failed_renewals_block_writes_before_lease_expires(
    spark, tmp_path, monkeypatch
):
    def fail(_):
        raise OSError("simulated outage")

    table = Table(spark, str(tmp_path / "numbers"))
    with exclusive_run(spark, str(tmp_path), lease_seconds=1):
        monkeypatch.setattr(Marker, "renew", fail)
        time.sleep(0.9)
        with pytest.raises(LeaseLostError):
            table.append(spark.range(1))
    assert not table.exists()


def test_restart_waits_for_orphaned_lease_to_expire(spark, tmp_path):
    marker = tmp_path / "runs" / "killed"
    marker.parent.mkdir()
    marker.touch()
    with exclusive_run(spark, str(tmp_path), lease_seconds=1):
        assert time.time() - marker.stat().st_mtime >= 1


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cleanup_removes_intermediates_and_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3), "given")
    intermediates = []

    def build_result():
        intermediates.append(materialize(input_df.filter("id > 0"), "step"))
        return intermediates[0]

    assert values(materialize_and_clean_up(spark, build_result, "result"), "id") == [
        1,
        2,
    ]
    assert not any(
        Path(path.removeprefix("file:")).exists()
        for path in intermediates[0].inputFiles()
    )
    assert input_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)

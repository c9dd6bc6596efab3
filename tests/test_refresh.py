import json

import pyarrow.parquet as pq
import pytest

from hirelake.functions.dates import utc_datetime
from hirelake.plans.marts import evaluation_feed
from hirelake.plans.quality import quality_gate
from hirelake.sources.store import Table
from tests.comparing import rows, run_sql, values
from tests.datasets import make_capture, captures, make_record, terms, write_dataset


@pytest.fixture(scope="module", params=["awkward_data", "sample_data", "empty_data"])
def before_and_after(request, tmp_path_factory):
    """Return a dataset and a copy whose Bronze table also includes the captures DuckDB reads from new landing files."""
    before_dir = request.getfixturevalue(request.param)
    history, dictionary = (
        pq.read_table(f"{before_dir}/{name}.parquet").to_pylist()
        for name in ("portal_captures", "technology_terms")
    )
    ingested_files = {row["source_file"] for row in history}
    new_rows = [
        row
        for row in run_sql("bronze_ingest", before_dir).to_pylist()
        if row["source_file"] not in ingested_files
    ]
    after_dir = tmp_path_factory.mktemp("after")
    return before_dir, write_dataset(
        after_dir, portal_captures=history + new_rows, technology_terms=dictionary
    )


@pytest.fixture(scope="module")
def two_uploads(tmp_path_factory):
    def make_landing_file(day, *records):
        return make_capture(
            None,
            source_file=f"/{day}.json",
            file_modification_time=utc_datetime(2026, 9, day),
            content=json.dumps(records),
        )

    files = [
        make_landing_file(
            1, make_record("a", rank=1, remote=True, tags=["x", "y"]), make_record(None)
        ),
        make_landing_file(
            3,
            make_record(
                "b", company=None, rank=2.5, remote=False, office={"floor": 2}, mixed=1
            ),
            make_record("a", mixed="x"),
        ),
        make_landing_file(4),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("uploads"),
        portal_captures=[make_capture("old")],
        landing_files=files,
    )


def test_refresh_overwrites_mart(spark, tmp_path):
    for key in "ab":
        evaluation_feed(
            spark,
            write_dataset(tmp_path / key, portal_captures=[make_capture(key)]),
            str(tmp_path),
        )
    assert values(
        Table(spark, str(tmp_path / "evaluation_feed")).read(), "external_job_id"
    ) == ["b"]

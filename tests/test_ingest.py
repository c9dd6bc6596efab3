"""Tests for file-based ingestion. The malformed snapshots are synthetic."""

import json
import os

import pytest
from hirelake.sources.bronze import Bronze
from hirelake.sources.feeds import PORTAL
from hirelake.streaming.archive import landing_schema_inference, schema_evolution_ingest
from tests.comparing import rows, values
from tests.datasets import make_capture, write_dataset


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def bronze(spark, tmp_path):
    return Bronze(spark, str(tmp_path / "state"), PORTAL)


def keys(df):
    return values(df, "portal_job_id")


def test_wide_file_is_ingested_without_data_loss(spark, tmp_path):
    snapshots = {"wide": {f"field_{i}": i for i in range(5001)}, "good": {"id": "1"}}
    files = [
        make_capture(None, source_file=f"/{name}.json", content=json.dumps(payload))
        for name, payload in snapshots.items()
    ]
    data_dir = write_dataset(tmp_path, landing_files=files)
    expected = dict.fromkeys([*snapshots["wide"], "id"], 1)
    assert (
        dict(
            rows(landing_schema_inference(spark, data_dir), "field_name", "value_count")
        )
        == expected
    )
    assert (
        dict(
            rows(schema_evolution_ingest(spark, data_dir), "field_name", "filled_rows")
        )
        == expected
    )

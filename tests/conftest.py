import os
from contextlib import ExitStack
from itertools import count
from pathlib import Path

import pytest

from hirelake.session import build_session, temporary_setting
from hirelake.sources.files import Folder
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Day and month boundaries must be in UTC regardless of the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    with ExitStack() as stack:
        yield lambda conf: [
            stack.enter_context(temporary_setting(spark, *setting))
            for setting in conf.items()
        ]


@pytest.fixture
def crash(monkeypatch):
    """Inject a single failure on the given write to a table, just before or just after it commits."""

    def inject_failure(table, *, after_commit, on_write=1):
        original_write_text = Folder.write_text
        write_counter = count(1)

        def fail_once(folder, name, text):
            should_fail = (
                Path(folder.path).parent.name == table
                and next(write_counter) == on_write
            )
            if after_commit or not should_fail:
                original_write_text(folder, name, text)
            if should_fail:
                raise OSError("simulated crash")

        monkeypatch.setattr(Folder, "write_text", fail_once)

    return inject_failure

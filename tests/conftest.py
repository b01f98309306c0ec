"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from rowtide.session import session_builder
from rowtide.sources.records import RecordFolder
from rowtide.streaming.runner import StreamTarget
from tests.brute_force.feeds import InputTables
from tests.hostile_data import write_adversarial_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a fractional-hour UTC offset to catch time zone dependencies."""
    settings = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = (
        session_builder("tests").master("local[8]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return InputTables(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_sample(data_root):
    return InputTables(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(data_dir)
    return InputTables(data_dir)


@pytest.fixture(params=["hostile", "sample"])
def tables(request):
    """Parametrize a test over the adversarial and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(tmp_path):
    """Create an empty streaming source directory that is read one file per micro-batch."""
    (tmp_path / "inbox").mkdir()
    return RecordFolder(str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def target(tmp_path):
    return StreamTarget(
        str(tmp_path / "data"), str(tmp_path / "checkpoint"), drain=True
    )

"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample datasets sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from ledgerloom import build_session
from tests.sample_data import (
    MANY_PARTITIONS_CONF,
    settings,
    write_empty_copy,
    write_dirty_copy,
)


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def rough_folder(small_folder, tmp_path_factory) -> str:
    return write_dirty_copy(small_folder, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_folder(tiny_folder, tmp_path_factory) -> str:
    return write_empty_copy(tiny_folder, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        yield


@pytest.fixture
def small_document_tasks(spark, monkeypatch):
    """Reduce the target size of document tasks to suit the sample tables."""
    monkeypatch.setattr("ledgerloom.task_sizes.COMPRESSED_TASK_BYTES", 16 * 2**10)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        yield


@pytest.fixture(params=["small", "rough"])
def folder(request) -> str:
    """Run a test on the unmodified sample tables, then on a dirty copy with many partitions."""
    if request.param == "rough":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_folder")

"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable; tests that need it skip without it.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from snaplog.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="snaplog-tests-")
    session = build_session(
        "local[4]",
        "snaplog-tests",
        shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch, "spark.sql.warehouse.dir": scratch + "/warehouse"},
    )
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


def data_root(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(base, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no test data at {path}")
    return path


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def medium_root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return data_root("odd")

"""Shared fixtures: one local Spark session and the folders of landed tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventflow.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventflow-tests-")
    session = build_session("local[4]", "eventflow-tests", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": scratch,
                                  "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                                  "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(data_root(), "odd")

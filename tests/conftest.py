"""Shared fixtures: one local Spark session and access to the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the
``odd`` copy with nulls, repeats and repeated keys) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from kestrel.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf(data_root):
    """Path of a table folder by name, e.g. sf("sf0.01") or sf("odd")."""
    return lambda name: os.path.join(data_root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("kestrel-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.default.parallelism": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="kestrel-test-")

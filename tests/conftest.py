"""Shared fixtures: a local session and the test table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01, sf0.1 and odd
table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from viewstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="viewstar-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewstar-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")

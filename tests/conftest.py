"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from reelsync.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelsync-tests-")
    session = build_session("local[4]", "reelsync-tests", {
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": os.path.join(scratch, "shared"),
        "spark.ui.enabled": "false",
        "spark.sql.streaming.checkpointLocation": os.path.join(scratch, "streams"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request):
    return data_dir(request.param)

"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table folders (and the
small ``odd`` copy with nulls, repeated rows and repeated keys, when present).
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from leadlens.session import build_session  # noqa: E402


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def table_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", app_name="leadlens-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return table_dir("odd")

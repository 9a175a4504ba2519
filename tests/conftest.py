"""Shared fixtures: one local Spark session and the test-data folder (from ``TEST_DATA_DIR``)."""

from __future__ import annotations

import os
import tempfile

import pytest

from basketcast.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("basketcast-tests", master="local[*]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session, fallback=tempfile.mkdtemp(prefix="basketcast-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    return path


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)

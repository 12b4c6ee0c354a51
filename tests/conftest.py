"""Shared fixtures: one local session per test run and the test-data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from ledgerloom.session import build_session, shared_dir

    session = build_session("ledgerloom-tests", master="local[8]", shuffle_partitions=8)
    shared_dir(session)
    yield session
    session.stop()


def _data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)

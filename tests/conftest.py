"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from idsift.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="idsift-tests",
                            extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="idsift-warehouse-")})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="idsift-ckpt-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="idsift-test-")

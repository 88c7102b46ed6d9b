"""Shared fixtures: one local Spark session, the tables folders and DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tabreg.session import local_session

TABLES = ["parcel_snapshots", "snapshot_lines", "parcel_sales", "prediction_runs", "feature_presets"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tabreg-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="tabreg-test-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con

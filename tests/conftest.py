"""Shared fixtures: one local Spark session and DuckDB connections over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from sifter.session import build_session
from sifter.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sifter-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="sifter-scratch-")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def roots():
    """Data folders the comparisons run on: a regular scale and the odd-rows copy."""
    found = [p for p in (data_root("sf0.01"), data_root("odd")) if os.path.isdir(p)]
    assert found, "no test tables under TEST_DATA_DIR"
    return found

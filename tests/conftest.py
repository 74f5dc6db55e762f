"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison helper.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the small folder of
odd rows (``odd``) comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="audience-engine-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("audience-engine-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB with every table of the folder registered as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canon(rows, columns) -> list[tuple]:
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same(df, expected_rows, columns=None):
    columns = columns or df.columns
    got = canon(df.collect(), columns)
    want = canon(expected_rows, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want

"""Shared fixtures: one local Spark session and the sample table folders.

The folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from storelens.sources import TABLE_NAMES, table_path


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="storelens-test-")
    builder = (SparkSession.builder.master("local[8]")
               .appName("storelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        # The setting is fixed once a session starts; restart with a test folder.
        session.stop()
        session = (builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
                   .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="storelens-run-")


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_match(actual: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    """Compare two results as multisets, floats within a relative 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return False, f"row counts differ: {len(a)} vs {len(e)}"
    key = lambda r: tuple((x is None, str(type(x).__name__), str(x)) for x in r)
    exact_a, exact_e = Counter(a), Counter(e)
    if exact_a == exact_e:
        return True, ""
    sa, se = sorted(a, key=key), sorted(e, key=key)
    for ra, re_ in zip(sa, se):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            return False, f"first difference: {ra} vs {re_}"
    return True, ""

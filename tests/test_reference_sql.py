"""Every query that has reference SQL must return the same rows as DuckDB.

Reference SQL lives beside each query as a ``<NAME>_SQL`` constant and is
written independently of the Spark plan.  Both run on the small sample
folders, including ``odd``, whose tables carry NULLs, copies and repeated
keys.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import storelens.plans as plans_pkg
import storelens.streaming as streaming_pkg
from tests.conftest import data_dir, duckdb_rows, rows_match


def _pairs():
    out = []
    modules = [f"storelens.plans.{i.name}" for i in pkgutil.iter_modules(plans_pkg.__path__)]
    modules += [f"storelens.streaming.{i.name}"
                for i in pkgutil.iter_modules(streaming_pkg.__path__)]
    for name in modules:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and attr.isupper():
                fn = getattr(module, attr[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(module, attr), id=attr[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", _pairs())
def test_matches_reference_sql(spark, query, sql, folder):
    path = data_dir(folder)
    actual = [tuple(r) for r in query(spark, path).collect()]
    expected = duckdb_rows(sql, path)
    ok, why = rows_match(actual, expected)
    assert ok, why

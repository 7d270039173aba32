"""Physical plans: filters reach the scan, no Python in reports, small sides broadcast."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io
import re

import pytest

from storelens.plans import products, stores, trends, warranty
from tests.conftest import data_dir

REPORT_MODULES = ("stores", "products", "trends", "warranty", "approx")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _reports():
    found = []
    for name in REPORT_MODULES:
        module = importlib.import_module(f"storelens.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not attr.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]:
                found.append(pytest.param(fn, id=attr))
    return found


@pytest.mark.parametrize("report", _reports())
def test_reports_run_without_python_udfs(spark, report):
    text = plan_text(report(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_year_filter_is_pushed_to_the_scan(spark):
    text = plan_text(stores.store_units_in_year(spark, data_dir("sf0.001"), year=2023))
    assert "GreaterThanOrEqual(sale_date,2023-01-01)" in text
    assert "LessThan(sale_date,2024-01-01)" in text


def test_claim_year_filter_is_pushed(spark):
    text = plan_text(warranty.claims_by_category(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(claim_date,2023-01-01)" in text
    assert "LessThan(claim_date,2025-01-01)" in text


def test_only_needed_columns_are_read(spark):
    text = plan_text(trends.units_in_month(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<sale_date:date,quantity:int>" in text


def test_dimensions_broadcast_and_sales_aggregate_before_shuffle(spark):
    text = plan_text(stores.units_by_store(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "partial_sum" in text


def test_per_group_top_is_limited_before_the_shuffle(spark):
    text = plan_text(stores.best_weekday_by_store(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_tiles_use_no_whole_table_ntile(spark):
    text = plan_text(products.revenue_by_product_quantile(spark, data_dir("sf0.001")))
    assert re.search(r"(?<!perce)ntile\(", text) is None

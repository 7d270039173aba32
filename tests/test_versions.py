"""Tables that are built again: whoever reads them by name gets every row once.  Rows are made up where a test builds them."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.plans import facts, quality, warehouse
from storelens.plans.facts import build_sales_fact
from storelens.sources import TABLE_NAMES, RetailTables
from tests.conftest import data_dir

BUILDS = [quality.dedupe_categories, quality.dedupe_stores, quality.dedupe_products, quality.dedupe_stores_by_key, quality.dedupe_products_by_key,
          quality.quarantine_invalid_sales, quality.quarantine_invalid_claims, facts.build_sales_fact, facts.build_claims_fact, warehouse.build_sales_cube]


@pytest.mark.parametrize("build", BUILDS, ids=lambda f: f.__name__)
def test_a_second_run_replaces_the_table(spark, scratch_dir, build):
    rows = lambda df: Counter(map(tuple, df.collect()))
    first = rows(build(spark, data_dir("odd"), output=f"{scratch_dir}/table"))
    again = rows(build(spark, data_dir("odd"), output=f"{scratch_dir}/table"))
    shown = spark.table(f"storelens.{build.__name__}")
    assert first == again and first
    if "quarantined" in shown.columns:
        name = "sale_records" if "sales" in build.__name__ else "warranty_claims"
        stored = RetailTables(spark, data_dir("odd")).table(name)
        assert rows(shown.select(*stored.columns)) == rows(stored)
        shown = shown.where("quarantined").drop("quarantined")
    assert rows(shown) == first


def test_a_second_run_replaces_the_clean_warehouse(spark, scratch_dir):
    for _ in range(2):
        counts = {r.table_name: r for r in warehouse.build_clean_warehouse(spark, data_dir("odd"), output=f"{scratch_dir}/clean").collect()}
    for name in TABLE_NAMES:
        shown, key = spark.table(f"storelens.clean_{name}"), RetailTables(spark, data_dir("odd")).table(name).columns[0]
        assert shown.count() == counts[name].written + counts[name].quarantined == shown.select(key).distinct().count()


def test_a_later_run_replaces_only_its_own_periods(spark, scratch_dir):
    loaded = dt.datetime(2024, 7, 1)

    def build(*sales):
        rows = [(n, date, 1, 1, units, loaded) for n, date, units in sales]
        build_sales_fact(spark, RetailTables.from_rows(spark, sale_records=rows), output=f"{scratch_dir}/fact")
        return sorted((r.sale_id, r.quantity) for r in spark.table("storelens.build_sales_fact").collect())

    assert build() == []
    assert build((1, dt.date(2024, 1, 5), 1), (2, dt.date(2024, 2, 5), 1), (3, None, 1)) == [(1, 1), (2, 1), (3, 1)]
    assert build((2, dt.date(2024, 2, 5), 9), (3, None, 9)) == [(1, 1), (2, 9), (3, 9)]
    assert build() == [(1, 1), (2, 9), (3, 9)]


def test_a_query_under_way_keeps_its_rows(spark, scratch_dir):
    def build(name):
        stores = spark.createDataFrame([(1, name, "Chile")], "store_id long, store_name string, country string")
        return quality.dedupe_stores(spark, RetailTables(spark, frames={"stores": stores}), output=f"{scratch_dir}/stores")

    before = build("Old").select(F.max("store_name"))
    build("New")
    assert before.first()[0] == "Old" and spark.table("storelens.dedupe_stores").first().store_name == "New"

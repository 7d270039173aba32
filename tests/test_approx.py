"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pytest

from storelens.plans import approx
from tests.conftest import data_dir, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, folder):
    path = data_dir(folder)
    got = {r.sale_month: r.distinct_products
           for r in approx.approx_distinct_products_by_month(spark, path).collect()}
    exact = {m: (n, rows) for m, n, rows in duckdb_rows(
        "SELECT strftime(sale_date, '%Y-%m'), count(DISTINCT product_id), count(*) "
        "FROM sale_records WHERE sale_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1",
        path)}
    assert set(got) == set(exact)
    for month, (n, rows) in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month
        assert got[month] <= rows * 1.05


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_meet_bounds(spark, folder):
    path = data_dir(folder)
    share = 0.001
    got = {r.product_id: r.units
           for r in approx.approx_top_products_by_units(spark, path, share).collect()}
    truth = dict(duckdb_rows(
        "SELECT product_id, sum(quantity) FROM sale_records "
        "WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1", path))
    total = sum(truth.values())
    for pid, units in truth.items():
        if units >= share * total:
            assert pid in got
    for pid, est in got.items():
        assert truth[pid] >= 0.9 * share * total
        assert abs(est - truth[pid]) <= 0.1 * share * total


def _rank_ok(values: list[float], reported: float, q: float) -> bool:
    n = len(values)
    lo = bisect.bisect_left(values, reported)
    hi = bisect.bisect_right(values, reported)
    target = q * n
    slack = 0.01 * n + 1
    return reported in values and lo - slack <= target <= hi + slack


def test_line_value_quantile_ranks(spark):
    path = data_dir("odd")
    got = approx.approx_line_value_quantiles_by_store(spark, path).collect()
    rows = duckdb_rows("""
        WITH pr AS (SELECT product_id, price FROM (
          SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
            category_id NULLS LAST, launch_date NULLS LAST, price NULLS LAST) rn FROM products)
          WHERE rn = 1)
        SELECT s.store_id, CAST(s.quantity * pr.price AS DOUBLE)
        FROM sale_records s JOIN pr ON s.product_id = pr.product_id
        WHERE s.quantity * pr.price IS NOT NULL""", path)
    by_store = defaultdict(list)
    for sid, v in rows:
        by_store[sid].append(v)
    assert {r.store_id for r in got} == set(by_store)
    for r in got:
        vals = sorted(by_store[r.store_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.store_id, q)


def test_days_to_claim_quantile_ranks(spark):
    path = data_dir("odd")
    got = approx.approx_days_to_claim_quantiles_by_category(spark, path).collect()
    rows = duckdb_rows("""
        WITH pr AS (SELECT product_id, category_id FROM (
          SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
            category_id NULLS LAST, launch_date NULLS LAST, price NULLS LAST) rn FROM products)
          WHERE rn = 1)
        SELECT pr.category_id, date_diff('day', s.sale_date, w.claim_date)
        FROM warranty_claims w JOIN sale_records s ON w.sale_id = s.sale_id
        LEFT JOIN pr ON s.product_id = pr.product_id
        WHERE w.claim_date IS NOT NULL AND s.sale_date IS NOT NULL""", path)
    by_cat = defaultdict(list)
    for cat, d in rows:
        by_cat[cat].append(d)
    assert {r.category_id for r in got} == set(by_cat)
    for r in got:
        vals = sorted(by_cat[r.category_id])
        assert r.pairs == len(vals)
        assert _rank_ok(vals, r.median_days, 0.5)
        assert _rank_ok(vals, r.p90_days, 0.9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_sketches_answer_any_range_of_days(spark, folder):
    path = data_dir(folder)
    days = defaultdict(set)
    for day, product in duckdb_rows("SELECT DISTINCT sale_date, product_id FROM sale_records WHERE sale_date IS NOT NULL AND product_id IS NOT NULL", path):
        days[day].add(product)
    sold = lambda first, last: len(set().union(*(p for day, p in days.items() if first <= day <= last)))
    got = {r.sale_date: r.distinct_products for r in approx.rolling_distinct_products(spark, path).collect()}
    assert set(got) == set(days)
    for day, n in got.items():
        assert abs(n - sold(day - dt.timedelta(29), day)) <= 0.05 * n
    sketches, low, high = approx.write_product_sketches(spark, path), min(days), max(days)
    for first, last in ((low, high), (low, low), (high, low - dt.timedelta(1))):
        assert abs(approx.distinct_products_between(sketches, first, last) - sold(first, last)) <= 0.05 * sold(first, last)

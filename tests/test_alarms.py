"""Claim-rate alarms against a day-by-day count, in one run and with a stop after every few loads."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq

from storelens.sources import SCHEMAS, TABLE_NAMES, RetailTables
from storelens.streaming.alarms import stream_claim_rate_alarms
from tests.conftest import data_dir
from tests.test_streaming import _split_loads, _stage


def _expected(sales, claims):
    """Alarms found by going through every day of every product."""
    last_key = lambda v: tuple((x is None, x) for x in v)
    first_sales, first_claims = {}, {}
    for sale_id, date, store, product, quantity, loaded in sorted(sales, key=lambda r: (r[5], last_key(r[1:5]))):
        first_sales.setdefault(sale_id, (product, loaded.date()))
    for claim_id, date, sale_id, status, loaded in sorted(claims, key=lambda r: (r[4], last_key(r[1:4]))):
        first_claims.setdefault(claim_id, (sale_id, loaded.date()))
    day = min(d for _, d in [*first_sales.values(), *first_claims.values()])
    last = max(d for _, d in [*first_sales.values(), *first_claims.values()])
    watch, hits = {}, {}
    for product, arrived in first_sales.values():
        watch.setdefault(product, []).append(arrived)
    for sale_id, arrived in first_claims.values():
        if sale_id in first_sales:
            product, sold = first_sales[sale_id]
            if (on := max(arrived, sold)) <= sold + dt.timedelta(days=180):
                hits[product, on] = hits.get((product, on), 0) + 1
    scores, out = dict.fromkeys((p for p in watch if p is not None), 0), set()
    while day <= last:
        for product in scores:
            if scores[product] or (product, day) in hits:
                watched = sum(a <= day <= a + dt.timedelta(days=180) for a in watch[product])
                scores[product] = max(0, scores[product] + 1000 * hits.get((product, day), 0) - watched)
                if scores[product] >= 3000:
                    out.add((product, day, scores[product], watched))
                    scores[product] = 0
        day += dt.timedelta(days=1)
    return out


def _made_up():
    """Few products with many claims, some of which arrive before their sale or long after it."""
    draw = random.Random(9)
    at = lambda day: dt.datetime(2024, 1, 1, 2) + dt.timedelta(days=day, hours=draw.randint(0, 20))
    sales = [(i, dt.date(2024, 1, 1), 1, draw.choice([1, 1, 2, 3, None]), 1, at(draw.randint(0, 300))) for i in range(700)]
    claims = [(i, None, draw.randrange(720), "Pending", at(min(320, draw.randint(0, 60) + draw.choice([100, 250])))) for i in range(300)]
    return sales + [(*s[:3], 9, 1, s[5] + dt.timedelta(days=9)) for s in sales[:50]], claims + claims[:20]


def test_alarms_with_stops(spark, scratch_dir):
    sales, claims = _made_up()
    t = RetailTables.from_rows(spark, sale_records=sales, warranty_claims=claims)
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    loads = {}
    for name in ("sale_records", "warranty_claims"):
        pq.write_table(t.table(name).toArrow(), f"{tables}/{name}.parquet")
        os.makedirs(f"{scratch_dir}/all-{name}")
        loads[name] = _split_loads(tables, name, f"{scratch_dir}/all-{name}")
    expected = _expected(sales, claims)
    assert len(expected) > 10
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(stream_claim_rate_alarms(spark, tables)) == sorted(expected)
    for number in (3, 7, 20):  # claims are months ahead of the sales at first
        for name in loads:
            _stage(loads[name], f"{scratch_dir}/landing-{name}", number)
        got = rows(stream_claim_rate_alarms(spark, tables, output=f"{scratch_dir}/out", sales_input=f"{scratch_dir}/landing-sale_records",
                                            claims_input=f"{scratch_dir}/landing-warranty_claims", files_per_batch=2))
    assert got == sorted(expected)


def test_alarms_of_stored_tables(spark):
    t = RetailTables(spark, data_dir("sf0.001"))
    expected = _expected(*([tuple(r) for r in t.table(n).collect()] for n in ("sale_records", "warranty_claims")))
    assert {tuple(r) for r in stream_claim_rate_alarms(spark, data_dir("sf0.001")).collect()} == expected
    assert set(SCHEMAS) == set(TABLE_NAMES)

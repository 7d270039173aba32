"""Fair ranking of paid-repair shares and the interval of the price correlation, on tables made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np

from storelens.plans.claim_risk import paid_repair_share_ranking, price_claim_correlation_interval, price_claim_correlation_of_sold
from storelens.sources import RetailTables
from tests.conftest import data_dir

DAY, LOADED = dt.date(2024, 3, 1), dt.datetime(2024, 4, 1)


def _shares(spark, stores):
    """``stores``: claims and paid repairs of each."""
    sales, claims = [], []
    for store, (total, paid) in enumerate(stores):
        for k in range(total):
            n = len(sales)
            sales.append((n, DAY, store, 1, 1, LOADED))
            claims.append((n, DAY, n, "Paid Repaired" if k < paid else "Pending", LOADED))
    return RetailTables.from_rows(spark, stores=[(n, f"store {n}", "x") for n in range(len(stores))], sale_records=sales, warranty_claims=claims)


def test_a_store_with_two_claims_does_not_lead_by_luck(spark):
    rows = paid_repair_share_ranking(spark, _shares(spark, [(2, 2), (200, 160), (200, 40), (150, 45), (180, 60), (1, 0)])).collect()
    assert [r.store_id for r in rows][0] == 1 and [r.store_id for r in rows][-1] == 2
    by_store = {r.store_id: r for r in rows}
    assert abs(by_store[1].expected_share - 0.8) < 0.02 and 0.4 < by_store[0].expected_share < 0.8
    assert (by_store[0].claims, by_store[0].paid_repairs, by_store[0].paid_share) == (2, 2, 1.0)


def test_shares_that_differ_by_chance_only_count_the_same(spark):
    for stores, share in (([(50, 20), (100, 40), (150, 60)], 0.4), ([(3, 3), (4, 4)], 1.0), ([(5, 2)], 0.4)):
        assert {round(r.expected_share, 9) for r in paid_repair_share_ranking(spark, _shares(spark, stores)).collect()} == {share}
    assert paid_repair_share_ranking(spark, RetailTables.from_rows(spark)).collect() == []


def test_interval_is_that_of_samples_drawn_anew(spark):
    draw = random.Random(4)
    price = [draw.randint(100, 480) for _ in range(150)]
    counts = [max(0, round(p / 100 + draw.gauss(0, 2))) for p in price]
    sales = [(n, DAY, 1, n, 1, LOADED) for n in range(150)]
    claims = [(1000 * n + k, DAY, n, "Pending", LOADED) for n in range(150) for k in range(counts[n])]
    t = RetailTables.from_rows(spark, products=[(n, f"p{n}", "c", DAY, Decimal(p)) for n, p in enumerate(price)], sale_records=sales, warranty_claims=claims)
    rows = {r.product_range: r for r in price_claim_correlation_interval(spark, t).collect()}
    rng = np.random.default_rng(1)
    samples = [np.corrcoef(np.take(price, at), np.take(counts, at))[0, 1] for at in rng.integers(0, 150, (4000, 150))]
    low, high = np.quantile(samples, [0.025, 0.975])
    r = rows["ALL"]
    assert r == rows["LOW RANGE PRODUCT"].__class__(*["ALL", *rows["LOW RANGE PRODUCT"][1:]])
    assert r.products == 150 and abs(r.correlation - np.corrcoef(price, counts)[0, 1]) < 1e-4
    assert abs(r.lower - low) < 0.04 and abs(r.upper - high) < 0.04


def test_interval_lies_around_the_reported_correlation(spark):
    reported = {r.product_range: r.correlation for r in price_claim_correlation_of_sold(spark, data_dir("odd")).collect()}
    found = price_claim_correlation_interval(spark, data_dir("odd")).collect()
    assert {r.product_range: r.correlation for r in found} == reported
    assert all(r.lower <= r.correlation <= r.upper for r in found if r.correlation is not None)

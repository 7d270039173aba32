"""Void-claim effects against a plain fit over single claims, which the test makes up."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np

from storelens.plans.void_drivers import void_claim_drivers
from storelens.sources import RetailTables
from tests.conftest import data_dir


def _tables(spark, void):
    draw = random.Random(3)
    loaded = dt.datetime(2025, 1, 1)
    sales = [(i, draw.choice([dt.date(2024, 1, 1), None]), draw.choice([1, 2, 9]), draw.choice([1, 2, 3, None]), 1, loaded) for i in range(60)]
    claims = [(i, draw.choice([dt.date(2024, 3, 1), dt.date(2024, 9, 1), None]), draw.choice([*range(70), None]), "Warranty Void" if void(draw) else "Pending", loaded) for i in range(200)]
    return RetailTables.from_rows(spark, sale_records=sales, warranty_claims=claims, stores=[(1, "A", "Chile"), (2, "B", "Japan")],
                                  products=[(1, "x", "c1", None, Decimal(499)), (2, "y", "c2", None, Decimal(1000)), (3, "z", None, None, None)]), sales, claims


def test_effects_equal_a_fit_over_single_claims(spark):
    t, sales, claims = _tables(spark, lambda draw: draw.random() < .3)
    sold = {s[0]: s for s in sales}
    first = {}
    for c in sorted(claims, key=lambda c: (c[1] is None, c[1] or dt.date.min, c[0])):
        first.setdefault(c[2], c[0])
    facts = []
    for claim_id, date, sale_id, status, _ in claims:
        _, sale_date, store, product, *_ = sold.get(sale_id, (None,) * 6)
        facts.append((("country", {1: "Chile", 2: "Japan"}.get(store)), ("category_id", {1: "c1", 2: "c2"}.get(product)),
                      ("price_range", {1: "LOW RANGE PRODUCT", 2: "MID RANGE PRODUCT"}.get(product)),
                      ("claim_age", None if date is None or sale_date is None else "within 180 days" if (date - sale_date).days <= 180 else "later"),
                      ("claim_order", None if sale_id is None else "first" if first[sale_id] == claim_id else "repeat")))
    names = sorted({f for fs in facts for f in fs}, key=str)
    x = np.array([[1.0, *(n in fs for n in names)] for fs in facts])
    y = np.array([c[3] == "Warranty Void" for c in claims], float)
    beta, ridge = np.zeros(len(names) + 1), np.diag([0.0] + [1.0] * len(names))
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (p - y) + ridge @ beta)
    got = {(r.attribute, r.value): (r.claims, r.void_claims, r.odds_ratio) for r in void_claim_drivers(spark, t).collect()}
    assert set(got) == set(names)
    for k, name in enumerate(names, 1):
        assert got[name][:2] == (x[:, k].sum(), (x[:, k] * y).sum())
        assert abs(got[name][2] / np.exp(beta[k]) - 1) < 1e-8


def test_without_a_contrast_every_ratio_is_one(spark):
    for void in (True, False):
        rows = void_claim_drivers(spark, _tables(spark, lambda _: void)[0]).collect()
        assert rows and {r.odds_ratio for r in rows} == {1.0}
    assert void_claim_drivers(spark, RetailTables.from_rows(spark)).collect() == []


def test_counts_add_up_in_stored_tables(spark):
    totals = {}
    for r in void_claim_drivers(spark, data_dir("odd")).collect():
        totals[r.attribute] = totals.get(r.attribute, 0) + r.claims
    assert len(set(totals.values())) == 1 and len(totals) == 5

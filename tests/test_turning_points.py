"""Turning points against all ways to cut the months.  Sales are made up for the test."""

import datetime as dt
import math
import random
from decimal import Decimal
from itertools import combinations

import pytest

from storelens.plans.turning_points import best_cuts, store_turning_points
from storelens.sources import RetailTables
from tests.conftest import data_dir


def _all_cuts(shares, least):
    """The cheapest cuts, fewest first, from all there are."""
    n = len(shares)
    price = sum((a - b) ** 2 for a, b in zip(shares, shares[1:])) / (n - 1) * math.log(n)
    found = []
    for k in range(n // least):
        for inner in combinations(range(1, n), k):
            cuts = [0, *inner, n]
            parts = [shares[a:b] for a, b in zip(cuts, cuts[1:])]
            if min(map(len, parts)) >= least:
                found.append((sum((x - sum(p) / len(p)) ** 2 for p in parts for x in p) + price * len(parts), len(parts), cuts))
    lowest = min(found)[0]
    return min((f for f in found if f[0] <= lowest + 1e-9), key=lambda f: f[1:])[2]


def test_cuts_are_the_best_of_all():
    draw = random.Random(8)
    for _ in range(300):
        n, least = draw.randint(4, 13), draw.randint(1, 4)
        level = draw.choice([1, 10])
        shares = [draw.choice([0, 0, level]) + draw.random() * draw.choice([0, 1]) for _ in range(n)]
        assert best_cuts(shares, least) == _all_cuts(shares, least), (shares, least)
    assert best_cuts([3.3] * 48, 6) == [0, 48] and best_cuts([1.0, 2.0], 6) == [0, 2]
    assert best_cuts([1.0] * 20 + [5.0] * 28, 6) == [0, 20, 48]


def test_a_store_that_doubles(spark):
    loaded = dt.datetime(2025, 1, 1)
    sales = [(m * 10 + s, dt.date(2021 + m // 12, m % 12 + 1, 3), s, 1, (3 if m < 24 else 12) if s == 1 else 9, loaded) for m in range(48) for s in (1, 2)]
    sales += [(999, dt.date(2021, 1, 3), None, 1, 50, loaded), (998, dt.date(2020, 12, 31), 3, 1, 50, loaded), (997, dt.date(2022, 5, 1), 4, None, 1, loaded)]
    t = RetailTables.from_rows(spark, sale_records=sales, products=[(1, "Phone", "c", None, Decimal("10.00"))])
    got = {(r.store_id, r.period): (r.from_month, r.to_month, round(r.mean_share, 6), r.change and round(r.change, 6)) for r in store_turning_points(spark, t).collect()}
    first, then = 25.0, round(100 * 12 / 21, 6)
    assert got == {(1, 1): ("2021-01", "2022-12", first, None), (1, 2): ("2023-01", "2024-12", then, round(100 * 12 / 21 - 25, 6)),
                   (2, 1): ("2021-01", "2022-12", 75.0, None), (2, 2): ("2023-01", "2024-12", round(900 / 21, 6), round(900 / 21 - 75, 6)),
                   (4, 1): ("2021-01", "2024-12", 0.0, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_cover_all_months_once(spark, folder):
    stores = {}
    for r in store_turning_points(spark, data_dir(folder)).orderBy("store_id", "period").collect():
        stores.setdefault(r.store_id, []).append(r)
    number = lambda month: int(month[:4]) * 12 + int(month[5:])
    for periods in stores.values():
        assert [p.period for p in periods] == list(range(1, len(periods) + 1))
        assert (periods[0].from_month, periods[-1].to_month) == ("2021-01", "2024-12")
        assert all(number(b.from_month) == number(a.to_month) + 1 for a, b in zip(periods, periods[1:]))
        assert all(number(p.to_month) - number(p.from_month) >= 5 for p in periods)
    assert stores

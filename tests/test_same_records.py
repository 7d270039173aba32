"""Duplicate records against a comparison of all pairs.  Names are made up for the test where it builds them."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from storelens.operators import dimension_survivors
from storelens.plans.same_records import likely_same_records
from storelens.sources import RetailTables
from tests.conftest import data_dir


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(records):
    """Groups of ``(id, stored name, what must be equal)``, by linking every two records that are alike."""
    known = [(i, name, " ".join((name or "").split()).lower(), same) for i, name, same in records if None not in same]
    root = {i: i for i, *_ in known}

    def find(i):
        return i if root[i] == i else find(root[i])

    for k, (i, _, a, same) in enumerate(known):
        for j, _, b, other in known[k + 1:]:
            if same == other and a and b and re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and abs(len(a) - len(b)) < 3:
                edits = _distance(a, b)
                if edits == 0 or edits <= 2 and 4 * edits < max(len(a), len(b)):
                    low, high = sorted((find(i), find(j)))
                    root[high] = low
    groups = [find(i) for i, *_ in known]
    return {(i, name, find(i)) for i, name, *_ in known if groups.count(find(i)) > 1}


def _check(spark, t):
    rows = likely_same_records(spark, t).collect()
    stores = [(r.store_id, r.store_name, (None if r.country is None else " ".join(r.country.split()).lower(),)) for r in dimension_survivors(t.stores, "store_id").collect()]
    products = [(r.product_id, r.product_name, (r.category_id, r.launch_date)) for r in dimension_survivors(t.products, "product_id").collect()]
    for name, records in (("stores", stores), ("products", products)):
        got = [(r.record_id, r.name, r.group_id) for r in rows if r.table_name == name]
        assert len(got) == len(set(got)) and set(got) == _expected(records)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_groups_in_stored_tables(spark, folder):
    _check(spark, RetailTables(spark, data_dir(folder)))


def test_groups_of_misspelt_names(spark):
    draw = random.Random(6)
    names = ["Apple Fifth Avenue", "Ginza", "Covent Garden 2", "abc", "ab", "", None, "Île-de-France Nord"]

    def typo(name):
        for _ in range(draw.randint(0, 3) if name else 0):
            k = draw.randrange(len(name) + 1)
            name = name[:k] + draw.choice(["", "x", " ", "É", "7", name[k:k + 1].upper()]) + name[k + draw.randint(0, 1):]
        return name

    stores = [(i, typo(draw.choice(names)), draw.choice(["Japan", " japan ", "Chile", None])) for i in range(150)]
    products = [(i, typo(draw.choice(names)), draw.choice(["c1", "C1", None]), draw.choice([dt.date(2024, 1, 1), None]), None) for i in range(100)]
    assert _check(spark, RetailTables.from_rows(spark, stores=stores, products=products))


def test_no_records(spark):
    assert likely_same_records(spark, RetailTables.from_rows(spark)).collect() == []

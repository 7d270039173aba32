"""Likeness of stores over several blocks and slices, with counts made up for the test."""

import random
from itertools import combinations

from storelens.plans import assortment
from storelens.plans.assortment import store_likeness


def test_blocks_and_slices_change_nothing(spark, monkeypatch):
    draw = random.Random(2)
    counts = {(s, p): draw.randint(1, 9) for s in range(40) for p in draw.sample(range(60), draw.randint(1, 12))}
    rows = spark.createDataFrame([(s, p, n) for (s, p), n in counts.items()], "store_id long, product_id long, n long")
    expected = {(a, b): dot for a, b in combinations(range(40), 2) if (dot := sum(n * counts.get((b, p), 0) for (s, p), n in counts.items() if s == a))}
    for stores, size in ((1_000, 4_000_000), (7, 90)):
        monkeypatch.setattr(assortment, "BLOCK_STORES", stores)
        monkeypatch.setattr(assortment, "BLOCK_ROWS", size)
        assert {(r.a, r.b): r.dot for r in store_likeness(rows).collect()} == expected

"""Shared operators against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from storelens.functions import plain_text, rounded_ratio, thousands
from storelens.operators import (
    BROADCAST_ROW_LIMIT,
    claims_per_sale,
    equal_count_tiles,
    first_per_key,
    hashed_claims,
    latest_per_key,
    left_join_spreading_nulls,
)
from storelens.sources import RetailTables


def brute_tiles(values, tiles):
    ordered = sorted(values, key=lambda v: (v is None, -(v or 0)))
    n = len(ordered)
    q, r = divmod(n, tiles)
    out, pos = {}, 0
    for tile in range(1, tiles + 1):
        size = q + (1 if tile <= r else 0)
        chunk = ordered[pos:pos + size]
        pos += size
        if chunk:
            nums = [v for v in chunk if v is not None]
            out[tile] = (len(chunk), sum(nums) if nums else None)
    return out


@pytest.mark.parametrize("seed,n,tiles,buckets", [
    (1, 0, 5, 4), (2, 3, 5, 4), (3, 5, 5, 1), (4, 97, 5, 8), (5, 200, 7, 16),
    (6, 64, 3, 64), (7, 150, 10, 3),
])
def test_tiles_match_ntile(spark, seed, n, tiles, buckets):
    rng = random.Random(seed)
    pool = [Decimal(rng.randint(-5, 40)) for _ in range(6)]
    values = [None if rng.random() < 0.1 else
              (rng.choice(pool) if rng.random() < 0.5 else Decimal(rng.randint(-100, 1000)))
              for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,0)")
    got = {r.tile: (r.rows, r.total) for r in
           equal_count_tiles(df, "v", tiles, buckets=buckets).collect()}
    assert got == brute_tiles(values, tiles)


def test_one_value_holding_most_rows_spans_tiles(spark):
    values = [Decimal(7)] * 1000 + [Decimal(i) for i in range(20)] + [None] * 30
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,0)")
    got = {r.tile: (r.rows, r.total) for r in equal_count_tiles(df, "v", 5).collect()}
    assert got == brute_tiles(values, 5)


def half_away(num, den, digits, times=100):
    x = Fraction(num) * times / Fraction(den)
    scaled = abs(x) * 10 ** digits
    whole = int(scaled + Fraction(1, 2))
    return (1 if x >= 0 else -1) * whole / 10 ** digits


def test_rounded_ratio_is_exact_at_halves(spark):
    cases = [(5883, 20000, 4), (29415, 100000, 2), (1, 8, 3), (-1, 8, 3), (1, -8, 3),
             (2, 3, 2), (1005, 100000, 2), (0, 7, 2), (3, 0, 2), (123456789, 7, 4)]
    df = spark.createDataFrame([(a, b, d) for a, b, d in cases], "a long, b long, d int")
    exprs = [rounded_ratio(F.lit(a), F.lit(b), d).alias(f"c{i}") for i, (a, b, d) in
             enumerate(cases)]
    got = df.limit(1).select(*exprs).first()
    for i, (a, b, d) in enumerate(cases):
        expect = None if b == 0 else half_away(a, b, d)
        assert got[f"c{i}"] == expect, (a, b, d)


def test_text_formats(spark):
    df = spark.createDataFrame([(Decimal("1234567.50"), 29.41), (Decimal("-1234.49"), 5.0),
                                (Decimal("0.49"), 0.5), (Decimal("2.5"), 0.0)],
                               "m decimal(20,2), r double")
    got = df.select(thousands("m").alias("t"), plain_text("r").alias("p")).collect()
    assert [(r.t, r.p) for r in got] == [("1,234,568", "29.41"), ("-1,234", "5"), ("0", "0.5"),
                                         ("3", "0")]


def test_survivors_are_smallest_with_nulls_last(spark):
    # Made-up rows: repeated ids with text that differs only in case or blanks.
    rows = [(1, "b", "x"), (1, "a", None), (1, "a", "z"), (1, None, "a"), (2, None, None),
            (2, "Z", "q"), (3, "é", "q"), (3, "e ", "q"), (4, "A", "c"), (4, "a", "c")]
    df = spark.createDataFrame(rows, "id long, name string, country string")
    got = {r.id: (r.name, r.country) for r in first_per_key(df, "id", ["name", "country"])
           .collect()}

    def key(r):
        return tuple((v is None, v or "") for v in r[1:])

    expect = {}
    for r in sorted(rows, key=key):
        expect.setdefault(r[0], (r[1], r[2]))
    assert got == expect


def test_latest_version_wins_then_smallest(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, "Pending", t0), (1, "Replaced", t1), (1, "Paid Repaired", t1),
            (2, None, t1), (2, "Pending", t1), (3, "Pending", t0)]
    df = spark.createDataFrame(rows, "id long, status string, loaded_at timestamp_ntz")
    got = {r.id: r.status for r in latest_per_key(df, "id", "loaded_at", ["status"]).collect()}
    assert got == {1: "Paid Repaired", 2: "Pending", 3: "Pending"}


@pytest.mark.parametrize("key_type", ["string", "long"])
def test_left_join_spreading_nulls_matches_left_join(spark, key_type):
    rnd = random.Random(7)
    conv = str if key_type == "string" else int
    # Small keys, so that salts of NULL-key rows collide with real keys.
    left = [(i, None if rnd.random() < 0.4 else conv(rnd.randrange(6))) for i in range(200)]
    left += [left[0], left[1]]
    right = [(conv(k), f"v{k}{j}") for k in range(4) for j in range(rnd.randrange(1, 3))]
    ldf = spark.createDataFrame(left, f"id long, k {key_type}")
    rdf = spark.createDataFrame(right, f"k {key_type}, v string")

    def order(r):
        return r[0], str(r[1]), str(r[2])

    got = sorted((tuple(r) for r in left_join_spreading_nulls(ldf, rdf, "k", spread=4)
                  .select("id", "k", "v").collect()), key=order)
    expect = []
    for i, k in left:
        partners = [v for rk, v in right if k is not None and rk == k]
        expect += [(i, k, v) for v in partners] or [(i, k, None)]
    assert got == sorted(expect, key=order)


def test_one_row_per_key_sends_each_row_once(spark, capsys):
    df = spark.createDataFrame([(1, "b", None), (1, "b", 2), (1, None, 1), (None, None, None)], "k int, a string, n int")
    kept = first_per_key(df, "k", ["a", "n"])
    kept.explain()
    assert "min_by" not in capsys.readouterr().out
    assert {tuple(r) for r in kept.collect()} == {(1, "b", 2), (None, None, None)}


def test_many_claims_join_sales_without_a_sort(spark, capsys):
    claims = spark.range(3).select(F.col("id").alias("claim_id"), F.lit(None).cast("date").alias("claim_date"), F.col("id").alias("sale_id"),
                                   F.lit("Pending").alias("repair_status"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    t = RetailTables.from_frames(spark, warranty_claims=claims)
    sales = spark.range(5).select(F.col("id").alias("sale_id"))
    for count, hashed in ((BROADCAST_ROW_LIMIT, False), (BROADCAST_ROW_LIMIT + 1, True)):
        t.counts["warranty_claims"] = count
        joined = sales.join(hashed_claims(t, claims_per_sale(t.warranty_claims)), "sale_id", "left")
        joined.explain()
        assert ("ShuffledHashJoin" in capsys.readouterr().out) == hashed
        assert joined.where("claims = 1").count() == 3

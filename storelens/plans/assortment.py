"""Products that a store doesn't sell although the stores most like it do."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import ensure_checkpoint_dir

from .current import CURRENT_ROWS, current_sales

#: Stores compared at once, and rows of counts that a task holds for them.
BLOCK_STORES, BLOCK_ROWS = 1_000, 4_000_000


def _common_sales(block: pa.Table) -> pa.Table:
    """Products of the sales counts of every two stores of a pair of blocks, summed over the products of one slice."""
    stores, at = np.unique(block["store_id"], return_inverse=True)
    _, product = np.unique(block["product_id"], return_inverse=True)
    n, own = np.asarray(block["n"]).astype(float), np.asarray(block["own"])
    left, right = np.unique(at[own <= 0]), np.unique(at[own >= 0])  # -1: first block, 1: second, 0: both are one
    sums = np.zeros((len(left), len(right)))
    width = max(1, 20_000_000 // len(stores))  # columns of the dense matrix at a time
    for first in range(0, product.max() + 1, width):
        some = (product >= first) & (product < first + width)
        counts = np.zeros((len(stores), min(width, product.max() + 1 - first)))
        counts[at[some], product[some] - first] = n[some]
        sums += counts[left] @ counts[right].T
    a, b = np.nonzero(sums)
    a, b, value = stores[left[a]], stores[right[b]], sums[a, b]
    kept = (a < b) | (own != 0).any()  # within one block each pair is there twice, and each store with itself
    return pa.table({"a": a[kept], "b": b[kept], "dot": value[kept]})


def store_likeness(counts: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``dot``, the product of their counts ``n`` by ``product_id``, for all pairs of stores with a common product.

    Each pair comes once.  Stores are dealt into blocks, and every two blocks
    are multiplied as matrices, one slice of products at a time, so a popular
    product costs no more than another.
    """
    size = counts.agg(F.count_distinct("store_id").alias("stores"), F.count("*").alias("rows")).first()
    blocks, slices = size.stores // BLOCK_STORES + 1, size.rows // BLOCK_ROWS + 1
    own = F.pmod(F.xxhash64("store_id"), F.lit(blocks)).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), F.signum(own - other).cast("int").alias("own")))
    dealt = counts.select("store_id", "product_id", "n", F.pmod(F.xxhash64("product_id"), F.lit(slices)).alias("slice"), F.inline(pairs))
    return (dealt.groupBy("i", "j", "slice").applyInArrow(_common_sales, "a long, b long, dot double")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "dot").groupBy("a", "b").agg(F.sum("dot").alias("dot")))


def store_assortment_gaps(spark: SparkSession, source: "str | RetailTables", year: int = 2023, neighbours: int = 10, products: int = 10) -> DataFrame:
    """Up to ``products`` missing products per store by ``expected_sales``, judged by its ``neighbours`` most similar stores.

    Stores are alike if they sell products in like proportions: the cosine of
    their sales counts.  A product's expected sales are its mean share in the
    neighbours' sales times the store's own.  Ties go to the smaller id.
    """
    t = retail_tables(spark, source)
    ensure_checkpoint_dir(spark)
    start, end = (F.make_date(F.lit(y), F.lit(1), F.lit(1)) for y in (year, year + 1))
    counts = (current_sales(t).where((F.col("sale_date") >= start) & (F.col("sale_date") < end) & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("store_id", "product_id").agg(F.count("*").alias("n"))).checkpoint()
    stores = counts.groupBy("store_id").agg(F.sum("n").alias("sales"), F.sqrt(F.sum(F.col("n") * F.col("n")).cast("double")).alias("norm")).checkpoint()
    dots = store_likeness(counts)
    both = dots.select("a", "b", "dot").unionByName(dots.select(F.col("b").alias("a"), F.col("a").alias("b"), "dot"))
    side = lambda name: stores.select(F.col("store_id").alias(name), F.col("norm").alias(f"{name}_norm"))
    alike = both.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.round(F.col("dot") / (F.col("a_norm") * F.col("b_norm")), 6).alias("likeness"))
    # Stores without a common product follow by id; so many of the least ids are enough for every store.
    least = F.broadcast(stores.orderBy("store_id").limit(2 * neighbours + 1).select(F.col("store_id").alias("b")))
    others = stores.select(F.col("store_id").alias("a")).crossJoin(least).where("a <> b").withColumn("likeness", F.lit(0.0))
    known = alike.unionByName(others).groupBy("a", "b").agg(F.max("likeness").alias("likeness"))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("likeness"), "b"))
    near = known.withColumn("place", place).where(F.col("place") <= neighbours).select("a", "b").checkpoint()
    shares = counts.join(stores, "store_id").select(F.col("store_id").alias("b"), "product_id", (F.col("n") / F.col("sales")).alias("share"))
    offered = near.join(shares, "b").groupBy("a", "product_id").agg(F.sum("share").alias("share"), F.count("*").cast("int").alias("neighbours_selling"))
    missing = offered.withColumnRenamed("a", "store_id").join(counts.select("store_id", "product_id"), ["store_id", "product_id"], "left_anti")
    sizes = near.groupBy(F.col("a").alias("store_id")).agg(F.count("*").alias("near")).join(stores, "store_id")
    expected = F.round(F.col("share") / F.col("near") * F.col("sales"), 4)
    rank = F.row_number().over(Window.partitionBy("store_id").orderBy(F.desc("expected_sales"), "product_id"))
    return (missing.join(sizes, "store_id").withColumn("expected_sales", expected).where("expected_sales > 0")
            .withColumn("rank", rank).where(F.col("rank") <= products)
            .select("store_id", "rank", "product_id", "neighbours_selling", "expected_sales"))


STORE_ASSORTMENT_GAPS_SQL = "WITH " + CURRENT_ROWS + """,
k AS (SELECT store_id AS s, product_id AS p, count(*) AS n FROM cs WHERE year(sale_date) = 2023 AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
t AS (SELECT s, sum(n) AS total, sqrt(sum(n * n)) AS norm FROM k GROUP BY ALL),
d AS (SELECT a.s AS a, b.s AS b, sum(a.n * b.n) AS dot FROM k a JOIN k b ON a.p = b.p AND a.s <> b.s GROUP BY ALL),
l AS (SELECT a.s AS a, b.s AS b, round(coalesce(dot, 0) / (a.norm * b.norm), 6) AS c FROM t a JOIN t b ON a.s <> b.s LEFT JOIN d ON d.a = a.s AND d.b = b.s),
n AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY a ORDER BY c DESC, b) <= 10),
e AS (SELECT n.a, k.p, count(*) AS selling, sum(k.n / t.total) AS share FROM n JOIN k ON k.s = n.b JOIN t ON t.s = n.b GROUP BY ALL),
g AS (SELECT e.a, e.p, selling, round(share / (SELECT count(*) FROM n WHERE n.a = e.a) * t.total, 4) AS x FROM e JOIN t ON t.s = e.a
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.s = e.a AND k.p = e.p))
SELECT a AS store_id, CAST(row_number() OVER (PARTITION BY a ORDER BY x DESC, p) AS INTEGER) AS rank, p AS product_id, CAST(selling AS INTEGER) AS neighbours_selling, x AS expected_sales
FROM g WHERE x > 0 QUALIFY rank <= 10
"""

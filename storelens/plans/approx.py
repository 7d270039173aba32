"""Approximate aggregates: distinct counts, heavy hitters and quantiles.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketches; both merge partial sketches per task, so a store or
month holding a third of the rows still sends only one small sketch per task
through the shuffle.  Heavy hitters are found exactly with a partial
aggregation, which always satisfies the approximation bounds and costs one
row per product per task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import dimension, dimension_survivors
from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import output_path

# Relative standard deviation of the distinct-count sketch; 5% relative
# error is then five standard deviations away.
DISTINCT_RSD = 0.01
# Stored sketches have 2**13 registers, for a relative standard deviation of about 1%.
SKETCH_BITS = 13
# Percentile sketch accuracy: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 1000


def approx_distinct_products_by_month(spark: SparkSession,
                                      source: "str | RetailTables") -> DataFrame:
    """Estimated distinct product ids sold per sale month (``yyyy-MM``)."""
    t = retail_tables(spark, source)
    sales = t.sale_records.where(F.col("sale_date").isNotNull()
                                 & F.col("product_id").isNotNull())
    return (sales.groupBy(F.date_format("sale_date", "yyyy-MM").alias("sale_month"))
            .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).alias("distinct_products")))


def write_product_sketches(spark: SparkSession, source: "str | RetailTables", output: str | None = None) -> DataFrame:
    """Store one sketch of the product ids sold per day; return ``sale_date`` and ``sketch``.

    Sketches of a few KB merge, so the distinct products of any set of days
    follow from them without reading sales again.
    """
    t = retail_tables(spark, source)
    path = output_path(spark, "product_sketches", output)
    (t.sale_records.where("sale_date IS NOT NULL AND product_id IS NOT NULL").groupBy("sale_date")
     .agg(F.hll_sketch_agg("product_id", SKETCH_BITS).alias("sketch")).write.parquet(path))
    return spark.read.parquet(path)


def distinct_products_between(sketches: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated distinct products sold from ``first`` to ``last``, both included."""
    days = sketches.where(F.col("sale_date").between(first, last))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0] or 0


def rolling_distinct_products(spark: SparkSession, source: "str | RetailTables", days: int = 30, output: str | None = None) -> DataFrame:
    """Estimated distinct products sold in the ``days`` days up to each day of sales, from stored sketches."""
    sketches = write_product_sketches(spark, source, output)
    later = sketches.select(F.explode(F.sequence("sale_date", F.date_add("sale_date", days - 1))).alias("sale_date"), "sketch")
    return (later.join(sketches.select("sale_date"), "sale_date").groupBy("sale_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_products")))


def approx_top_products_by_units(spark: SparkSession, source: "str | RetailTables",
                                 share: float = 0.001) -> DataFrame:
    """Products selling at least ``share`` of all units, with their units.

    Rows with a NULL product or quantity are left out of both the units and
    the total.
    """
    t = retail_tables(spark, source)
    sales = t.sale_records.where(F.col("product_id").isNotNull()
                                 & F.col("quantity").isNotNull())
    per_product = sales.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = sales.agg(F.sum("quantity").alias("_total"))
    threshold = F.lit(Decimal(str(share))) * F.col("_total")
    return (per_product.crossJoin(F.broadcast(total))
            .where(F.col("units") >= threshold)
            .select("product_id", "units"))


def approx_line_value_quantiles_by_store(spark: SparkSession,
                                         source: "str | RetailTables") -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale-line value per store id.

    Line value is ``quantity * price`` with one surviving product row per
    id; NULL values are left out and NULL store ids form a group.
    """
    t = retail_tables(spark, source)
    products = dimension(t, "products", dimension_survivors(t.products, "product_id")
                         .select("product_id", "price"))
    values = (t.sale_records.select("store_id", "product_id", "quantity")
              .join(products, "product_id")
              .select("store_id", (F.col("quantity") * F.col("price")).cast("double")
                      .alias("value"))
              .where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (values.groupBy("store_id").agg(q.alias("q"))
            .select("store_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_days_to_claim_quantiles_by_category(spark: SparkSession,
                                               source: "str | RetailTables") -> DataFrame:
    """Approximate median and 90th percentile of days from sale to claim per category.

    Pairs are claims joined to every sale row with their sale_id; the
    category is that of the sale's surviving product row (NULL when there
    is none).  Pairs with a NULL date are left out; ``pairs`` is exact.
    """
    t = retail_tables(spark, source)
    products = dimension(t, "products", dimension_survivors(t.products, "product_id")
                         .select("product_id", "category_id"))
    pairs = (t.warranty_claims.where(F.col("claim_date").isNotNull())
             .select("sale_id", "claim_date")
             .join(t.sale_records.where(F.col("sale_date").isNotNull())
                   .select("sale_id", "sale_date", "product_id"), "sale_id")
             .join(products, "product_id", "left")
             .select("category_id", F.datediff("claim_date", "sale_date").alias("d")))
    q = F.percentile_approx("d", [0.5, 0.9], QUANTILE_ACCURACY)
    return (pairs.groupBy("category_id")
            .agg(q.alias("q"), F.count(F.lit(1)).alias("pairs"))
            .select("category_id", F.col("q")[0].cast("bigint").alias("median_days"),
                    F.col("q")[1].cast("bigint").alias("p90_days"), "pairs"))


APPROX_TOP_PRODUCTS_BY_UNITS_SQL = """
WITH s AS (SELECT product_id, quantity FROM sale_records
           WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
p AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM s GROUP BY product_id)
SELECT product_id, units FROM p WHERE units >= 0.001 * (SELECT sum(quantity) FROM s)
"""

"""What stores should have on their shelves, and days whose sales are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources import RetailTables, retail_tables

from .current import CURRENT_ROWS, current_products, current_sales


def missing_store_days(spark: SparkSession, source: "str | RetailTables", as_of: str = "2024-12-31", min_expected: int = 10) -> DataFrame:
    """Runs of days without sales in which a store should have had ``min_expected`` sales or more.

    Expected sales are the gap's days times the store's sales per day in the 90
    days before.  A gap that lasts until ``as_of`` is still open.  Sales are reduced to
    one row per store and day first, so a busy store costs no more than others.
    """
    t = retail_tables(spark, source)
    end = F.lit(as_of).cast("date")
    daily = (current_sales(t).where(F.col("store_id").isNotNull() & (F.col("sale_date") <= end))
             .groupBy("store_id", "sale_date").agg(F.count("*").alias("sales")))
    store = Window.partitionBy("store_id").orderBy(F.unix_date("sale_date"))
    gaps = (daily.withColumn("next", F.lead("sale_date").over(store))
            .withColumn("sales_before", F.sum("sales").over(store.rangeBetween(-89, 0)))
            .withColumn("last_day", F.coalesce(F.date_sub("next", 1), end))
            .withColumn("days", F.datediff("last_day", "sale_date")))
    expected = F.col("days") * F.col("sales_before")
    return (gaps.where((F.col("days") > 0) & (expected >= min_expected * 90))
            .select("store_id", F.date_add("sale_date", 1).alias("first_day"), "last_day", "days", "sales_before",
                    (expected / 90).alias("expected_sales"), F.col("next").isNull().alias("still_open")))


MISSING_STORE_DAYS_SQL = "WITH " + CURRENT_ROWS + """,
d AS (SELECT DISTINCT store_id, sale_date AS d FROM cs WHERE store_id IS NOT NULL AND sale_date <= DATE '2024-12-31'),
g AS (SELECT *, lead(d) OVER (PARTITION BY store_id ORDER BY d) AS n FROM d),
h AS (SELECT store_id, d + 1 AS f, coalesce(n - 1, DATE '2024-12-31') AS l, n IS NULL AS o FROM g),
b AS (SELECT h.*, (SELECT count(*) FROM cs WHERE cs.store_id = h.store_id AND sale_date < f AND sale_date >= f - 90) AS b FROM h WHERE l >= f)
SELECT store_id, f AS first_day, l AS last_day, CAST(l - f + 1 AS INTEGER) AS days, b AS sales_before, (l - f + 1) * b / 90 AS expected_sales, o AS still_open
FROM b WHERE (l - f + 1) * b >= 900
"""


def store_reorder_points(spark: SparkSession, source: "str | RetailTables", as_of: str = "2024-12-31", history_days: int = 365,
                         delivery_days: int = 28, service: int = 90) -> DataFrame:
    """Units at which a store should reorder a product, so that ``service`` percent of deliveries come in time.

    Every run of ``delivery_days`` days in the history counts, from the
    product's launch on.  ``reorder_point`` is the least number that the units
    sold in so many of these windows don't exceed.  Between two sales the
    windows' units stay the same, so only the changes are followed.
    """
    t = retail_tables(spark, source)
    end = F.lit(as_of).cast("date")
    start, last = F.date_sub(end, history_days - 1), history_days - delivery_days
    daily = (current_sales(t).where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("sale_date").between(start, end))
             .groupBy("store_id", "product_id", F.datediff("sale_date", start).alias("day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")))
    first = F.greatest(F.coalesce(F.datediff("launch_date", start), F.lit(0)), F.lit(0))
    sold = daily.join(current_products(t, "launch_date"), "product_id", "left").withColumn("first", first).where(F.col("first") <= last)
    # A sale enters the windows that start up to ``delivery_days`` before it and leaves those that start after it.
    change = lambda at, units: F.struct(F.greatest(at, F.col("first")).alias("at"), units.alias("change"))
    changes = F.array(change(F.col("first"), F.lit(0).cast("long")), change(F.col("day") - delivery_days + 1, F.col("units")), change(F.col("day") + 1, -F.col("units")))
    pair = ["store_id", "product_id"]
    moves = (sold.select(*pair, "first", F.inline(changes)).where(F.col("at") <= last)
             .groupBy(*pair, "at").agg(F.sum("change").alias("change"), F.first("first").alias("first")))
    along = Window.partitionBy(*pair).orderBy("at")
    levels = moves.select(*pair, (last + 1 - F.col("first")).alias("windows"), F.sum("change").over(along).alias("units"),
                          (F.coalesce(F.lead("at").over(along), F.lit(last + 1)) - F.col("at")).alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*pair).orderBy("units"))
    return (levels.withColumn("upto", upto).where(F.col("upto") * 100 >= F.col("windows") * service).groupBy(*pair)
            .agg(F.first("windows").cast("int").alias("windows"), F.greatest(F.min("units"), F.lit(0)).alias("reorder_point")))


STORE_REORDER_POINTS_SQL = "WITH " + CURRENT_ROWS + """,
h AS (SELECT cs.store_id, cs.product_id, sale_date AS d, quantity AS q, launch_date AS l FROM cs LEFT JOIN pr ON cs.product_id = pr.product_id
  WHERE store_id IS NOT NULL AND cs.product_id IS NOT NULL AND sale_date <= DATE '2024-12-31' AND sale_date > DATE '2024-12-31' - 365),
w AS (SELECT p.*, DATE '2024-12-31' - 364 + CAST(i AS INTEGER) AS f FROM (SELECT DISTINCT store_id, product_id, l FROM h) p CROSS JOIN (SELECT unnest(range(338)) AS i)),
u AS (SELECT w.store_id, w.product_id, w.f, coalesce(sum(q), 0) AS u FROM w LEFT JOIN h ON h.store_id = w.store_id AND h.product_id = w.product_id AND d BETWEEN f AND f + 27
  WHERE w.l IS NULL OR f >= w.l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY u) AS k, count(*) OVER (PARTITION BY store_id, product_id) AS n FROM u)
SELECT store_id, product_id, CAST(any_value(n) AS INTEGER) AS windows, CAST(greatest(min(u), 0) AS BIGINT) AS reorder_point
FROM r WHERE k * 100 >= n * 90 GROUP BY ALL
"""

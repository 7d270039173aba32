"""What is behind the revenue reports: drivers of growth, trends against the chain, and the effect of repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import round_half_away, rounded_ratio
from storelens.operators import dimension, nulls_last_order
from storelens.sources import RetailTables, retail_tables

from .current import CURRENT_ROWS, current_products, current_sales

MONEY = "decimal(38,2)"


def store_growth_drivers(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Percentage points that each category added to a store's revenue growth over the year before.

    Only years count in which the store had sales both then and in the year
    before.  Sales without a price or quantity have revenue 0.
    """
    t = retail_tables(spark, source)
    sold = (current_sales(t).where("store_id IS NOT NULL AND sale_date IS NOT NULL")
            .groupBy("store_id", "product_id", F.year("sale_date").alias("year")).agg(F.sum("quantity").alias("units")))
    yearly = (sold.join(current_products(t, "category_id", "price"), "product_id", "left").groupBy("store_id", "year", "category_id")
              .agg(F.sum(F.coalesce(F.col("units") * F.col("price"), F.lit(0))).cast(MONEY).alias("revenue")))
    nothing = F.lit(0).cast(MONEY)
    sides = yearly.select("store_id", "category_id", F.explode(F.array(
        F.struct(F.col("year").alias("sale_year"), "revenue", nothing.alias("previous_revenue"), F.lit(1).alias("now")),
        F.struct((F.col("year") + 1).alias("sale_year"), nothing.alias("revenue"), F.col("revenue").alias("previous_revenue"), F.lit(0).alias("now")))).alias("s"))
    whole = Window.partitionBy("store_id", "sale_year")  # one row per category
    return (sides.select("store_id", "category_id", "s.*").groupBy("store_id", "sale_year", "category_id")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("previous_revenue").cast(MONEY).alias("previous_revenue"),
                 F.max("now").alias("now"), F.min("now").alias("then"))
            .withColumn("both", (F.max("now").over(whole) == 1) & (F.min("then").over(whole) == 0))
            .withColumn("base", F.sum("previous_revenue").over(whole)).where("both")
            .select("store_id", "sale_year", "category_id", "revenue", "previous_revenue",
                    rounded_ratio(F.col("revenue") - F.col("previous_revenue"), "base", 4).alias("growth_points")))


STORE_GROWTH_DRIVERS_SQL = "WITH " + CURRENT_ROWS + """,
y AS (SELECT cs.store_id, CAST(year(sale_date) AS INTEGER) AS y, pr.category_id AS c, sum(coalesce(quantity * price, 0)) AS r
  FROM cs LEFT JOIN pr ON cs.product_id = pr.product_id WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
b AS (SELECT n.store_id, n.y, sum(p.r) AS base FROM (SELECT DISTINCT store_id, y FROM y) n
  JOIN y p ON p.store_id = n.store_id AND p.y = n.y - 1 GROUP BY ALL),
k AS (SELECT DISTINCT b.*, y.c FROM b JOIN y ON y.store_id = b.store_id AND y.y IN (b.y, b.y - 1)),
r AS (SELECT k.*, coalesce(n.r, 0) AS r, coalesce(p.r, 0) AS pr FROM k
  LEFT JOIN y n ON n.store_id = k.store_id AND n.y = k.y AND n.c IS NOT DISTINCT FROM k.c
  LEFT JOIN y p ON p.store_id = k.store_id AND p.y = k.y - 1 AND p.c IS NOT DISTINCT FROM k.c)
SELECT store_id, y AS sale_year, c AS category_id, r AS revenue, pr AS previous_revenue,
  CASE WHEN base <> 0 THEN sign(r - pr) * sign(base) *
    CAST((CAST(abs(r - pr) * 100 AS HUGEINT) * 2000000 + CAST(abs(base) * 100 AS HUGEINT)) // (2 * CAST(abs(base) * 100 AS HUGEINT)) AS DOUBLE) / 10000
  END AS growth_points
FROM r
"""


def store_trend_comparison(spark: SparkSession, source: "str | RetailTables", last_month: str = "2024-12", months: int = 48) -> DataFrame:
    """Slope of each store's monthly revenue beside that of all stores together.

    Rows count as stored, copies included.  The slope is that of the
    least-squares line over all months, those without sales being 0.
    """
    t = retail_tables(spark, source)
    year, month = map(int, last_month.split("-"))
    end = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    number = (F.year("sale_date") - year) * 12 + F.month("sale_date") - month + months
    sold = (t.sale_records.where((F.col("sale_date") >= F.add_months(end, 1 - months)) & (F.col("sale_date") < F.add_months(end, 1)))
            .groupBy("store_id", "product_id", number.alias("number")).agg(F.sum("quantity").alias("units")))
    prices = dimension(t, "products", t.products.groupBy("product_id").agg(F.sum("price").alias("price")))
    copies = dimension(t, "stores", t.stores.groupBy("store_id").agg(F.count("*").alias("copies")))
    monthly = (sold.join(prices, "product_id").groupBy("store_id", "number")
               .agg(F.coalesce(F.sum(F.col("units") * F.col("price")), F.lit(0)).cast(MONEY).alias("revenue")))
    per_store = (monthly.join(copies, "store_id").groupBy("store_id")
                 .agg(F.sum(F.col("revenue") * F.col("copies")).cast(MONEY).alias("running_total"),
                      F.sum(F.col("revenue") * F.col("copies") * (2 * F.col("number") - months - 1)).cast(MONEY).alias("lean")))
    chain = per_store.agg(F.sum("running_total").cast(MONEY).alias("chain_total"), F.sum("lean").cast(MONEY).alias("chain_lean"))
    spread = months * months - 1

    def percent(lean: str, total: str):
        return F.when(F.col(total) != 0, F.col(lean).cast("double") * 600 / (spread * F.col(total).cast("double")))

    return (per_store.crossJoin(chain)
            .select("store_id", "running_total", rounded_ratio(F.col("lean") * 6, F.lit(months * spread), 4, times=1).alias("monthly_trend"),
                    round_half_away(percent("lean", "running_total"), 4).alias("trend_percent"),
                    round_half_away(percent("chain_lean", "chain_total"), 4).alias("chain_trend_percent"),
                    round_half_away(percent("lean", "running_total") - percent("chain_lean", "chain_total"), 4).alias("trend_gap"))
            .orderBy(F.desc_nulls_last("trend_percent")))


STORE_TREND_COMPARISON_SQL = """
WITH j AS (SELECT st.store_id, (year(sale_date) - 2021) * 12 + month(sale_date) AS m, coalesce(sum(quantity * price), 0) AS r
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id JOIN products p ON s.product_id = p.product_id
  WHERE sale_date >= DATE '2021-01-01' AND sale_date < DATE '2025-01-01' GROUP BY ALL),
g AS (SELECT i.store_id, m.m, CAST(coalesce(j.r, 0) AS DOUBLE) AS r FROM (SELECT DISTINCT store_id FROM j) i
  CROSS JOIN (SELECT unnest(range(1, 49)) AS m) m LEFT JOIN j ON j.store_id = i.store_id AND j.m = m.m),
t AS (SELECT store_id, regr_slope(r, m) AS s, CASE WHEN sum(r) <> 0 THEN regr_slope(r, m) / avg(r) * 100 END AS p FROM g GROUP BY ALL),
h AS (SELECT CASE WHEN sum(r) <> 0 THEN regr_slope(r, m) / avg(r) * 100 END AS c FROM (SELECT m, sum(r) AS r FROM g GROUP BY ALL)),
a AS (SELECT store_id, sum(r) AS total FROM j GROUP BY ALL)
SELECT t.store_id, total AS running_total, round(s, 4) AS monthly_trend, round(p, 4) AS trend_percent, round(c, 4) AS chain_trend_percent,
       round(p - c, 4) AS trend_gap
FROM t JOIN a ON t.store_id = a.store_id CROSS JOIN h ORDER BY trend_percent DESC NULLS LAST
"""


def revenue_reconciliation_by_month(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Monthly revenue as reported over the stored rows, and how much of it repeated rows add.

    ``reported_revenue`` is ``clean_revenue`` plus what repeated stores and
    products add plus what repeated sales add.
    """
    t = retail_tables(spark, source)
    survivor = nulls_last_order([c for c in t.products.columns if c != "product_id"])
    prices = dimension(t, "products", t.products.groupBy("product_id").agg(
        F.sum("price").alias("all_prices"), F.min_by(F.struct("price"), survivor)["price"].alias("price")))
    copies = dimension(t, "stores", t.stores.groupBy("store_id").agg(F.count("*").alias("copies")))

    def units(sales: DataFrame, name: str) -> DataFrame:
        return (sales.where("sale_date IS NOT NULL")
                .groupBy("store_id", "product_id", F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))
                .agg(F.sum("quantity").alias(name)))

    sold = units(t.sale_records, "stored").unionByName(units(current_sales(t), "current"), allowMissingColumns=True)

    def revenue(units: str, price: str, times=F.lit(1)):
        return F.coalesce(F.sum((F.col(units) * F.col(price)).cast(MONEY) * times), F.lit(0)).cast(MONEY)

    sums = (sold.join(prices, "product_id").join(copies, "store_id").groupBy("sale_year", "sale_month")
            .agg(revenue("stored", "all_prices", F.col("copies")).alias("reported_revenue"),
                 revenue("stored", "price").alias("single"), revenue("current", "price").alias("clean_revenue")))
    return sums.select("sale_year", "sale_month", "reported_revenue",
                       (F.col("reported_revenue") - F.col("single")).cast(MONEY).alias("repeated_dimensions"),
                       (F.col("single") - F.col("clean_revenue")).cast(MONEY).alias("repeated_sales"), "clean_revenue")


REVENUE_RECONCILIATION_BY_MONTH_SQL = "WITH " + CURRENT_ROWS + """,
a AS (SELECT year(sale_date) AS y, month(sale_date) AS m, coalesce(sum(quantity * price), 0) AS r FROM sale_records s
  JOIN stores ON s.store_id = stores.store_id JOIN products ON s.product_id = products.product_id WHERE sale_date IS NOT NULL GROUP BY ALL),
b AS (SELECT year(sale_date) AS y, month(sale_date) AS m, sum(quantity * price) AS r FROM sale_records s
  JOIN st ON s.store_id = st.store_id JOIN pr ON s.product_id = pr.product_id GROUP BY ALL),
c AS (SELECT year(sale_date) AS y, month(sale_date) AS m, sum(quantity * price) AS r FROM cs
  JOIN st ON cs.store_id = st.store_id JOIN pr ON cs.product_id = pr.product_id GROUP BY ALL)
SELECT CAST(a.y AS INTEGER) AS sale_year, CAST(a.m AS INTEGER) AS sale_month, a.r AS reported_revenue, a.r - coalesce(b.r, 0) AS repeated_dimensions,
       coalesce(b.r, 0) - coalesce(c.r, 0) AS repeated_sales, coalesce(c.r, 0) AS clean_revenue
FROM a LEFT JOIN b ON a.y = b.y AND a.m = b.m LEFT JOIN c ON a.y = c.y AND a.m = c.m
"""

"""Product reports: units, prices, lifecycle, revenue tiles and rankings.

Revenue of a joined (sale, product) row is ``quantity * price``, and a
product row has one price, so the revenue a product row collects is its
price times the units of its id.  Sales are therefore reduced to one row per
``product_id`` first (a partial aggregation that never moves the sales table
whole) and the product dimension joins the reduced rows.  A product id stored
twice joins twice, as the reports require.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import in_years, percent_text, rounded_ratio
from storelens.operators import dealt, dimension, equal_count_tiles, ranked
from storelens.sources import RetailTables, retail_tables


def _daily_units(t: RetailTables) -> DataFrame:
    """Units per non-NULL product_id and sale date, of which there are nearly as many as sales."""
    sales = t.sale_records.where(F.col("product_id").isNotNull())
    return dealt(t, sales, "product_id", "sale_date").groupBy("product_id", "sale_date").agg(F.sum("quantity").alias("units"))


def _units_per_product(sales: DataFrame) -> DataFrame:
    """Units and sale rows per non-NULL product_id."""
    return (sales.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")))


def _product_revenue(t: RetailTables) -> DataFrame:
    """Units, revenue (exact decimal) and sale rows per (product_id, product_name)."""
    products = dimension(t, "products", t.products.select("product_id", "product_name", "price"))
    return (_units_per_product(t.sale_records).join(products, "product_id")
            .groupBy("product_id", "product_name")
            .agg(F.sum("units").alias("units"),
                 F.sum(F.col("price") * F.col("units")).alias("revenue"),
                 F.sum("lines").alias("sale_lines")))


def product_units_in_year(spark: SparkSession, source: "str | RetailTables",
                          year: int = 2023) -> DataFrame:
    """Units per (product_id, product_name) over sales dated in ``year``, most first."""
    t = retail_tables(spark, source)
    per_id = _units_per_product(t.sale_records.where(in_years("sale_date", [year])))
    products = dimension(t, "products", t.products.select("product_id", "product_name"))
    return (per_id.join(products, "product_id")
            .groupBy("product_id", "product_name")
            .agg(F.sum("units").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), "product_id", "product_name"))


PRODUCT_UNITS_IN_YEAR_SQL = """
SELECT p.product_id, p.product_name, CAST(sum(s.quantity) AS BIGINT) AS total_sales
FROM sale_records s JOIN products p ON s.product_id = p.product_id
WHERE year(s.sale_date) = 2023
GROUP BY p.product_id, p.product_name
ORDER BY total_sales DESC NULLS LAST
"""


def distinct_products_sold(spark: SparkSession, source: "str | RetailTables",
                           year: int = 2023) -> DataFrame:
    """Exact number of distinct non-NULL product ids sold in ``year``."""
    t = retail_tables(spark, source)
    return (t.sale_records.where(in_years("sale_date", [year]))
            .agg(F.count_distinct("product_id").alias("product_count")))


DISTINCT_PRODUCTS_SOLD_SQL = """
SELECT count(DISTINCT product_id) AS product_count
FROM sale_records WHERE year(sale_date) = 2023
"""


def average_price_by_category(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Mean list price of the joined product rows per category, 2 decimals, highest first."""
    t = retail_tables(spark, source)
    return (t.categories.join(t.products.select("category_id", "price"), "category_id")
            .groupBy("category_id", "category_name")
            .agg(rounded_ratio(F.sum("price"), F.count("price"), 2, times=1).alias("avg_price"))
            .orderBy(F.col("avg_price").desc_nulls_last(), "category_id", "category_name"))


AVERAGE_PRICE_BY_CATEGORY_SQL = """
WITH a AS (
  SELECT c.category_id, c.category_name,
         CAST(sum(p.price) * 100 AS HUGEINT) AS cents, count(p.price) AS n
  FROM categories c JOIN products p ON c.category_id = p.category_id
  GROUP BY c.category_id, c.category_name)
SELECT category_id, category_name,
  CASE WHEN n > 0 THEN sign(cents) * CAST((abs(cents) * 2 + n) // (2 * n) AS DOUBLE) / 100 END
    AS avg_price
FROM a ORDER BY avg_price DESC NULLS LAST
"""


def least_sold_product_by_country_year(spark: SparkSession,
                                       source: "str | RetailTables") -> DataFrame:
    """Per (country, sale year), the product(s) with the fewest units sold there; ties kept.

    NULL country or year form their own partitions; a NULL total ranks lowest.
    """
    t = retail_tables(spark, source)
    products = dimension(t, "products", t.products.select("product_id", "product_name"))
    stores = dimension(t, "stores", t.stores.select("store_id", "country"))
    per_store = (dealt(t, t.sale_records, "store_id", "product_id")
                 .groupBy("store_id", "product_id", F.year("sale_date").cast("bigint").alias("sale_year"))
                 .agg(F.sum("quantity").alias("units")))
    per_group = (per_store.join(products, "product_id").join(stores, "store_id")
                 .groupBy("product_id", "product_name", "sale_year", "country")
                 .agg(F.sum("units").alias("total_sales")))
    return (ranked(per_group, ["country", "sale_year"], "total_sales", descending=False)
            .select("product_id", "product_name", "total_sales", "sale_year", "country",
                    F.col("rank").cast("bigint").alias("rank")))


LEAST_SOLD_PRODUCT_BY_COUNTRY_YEAR_SQL = """
WITH a AS (
  SELECT p.product_id, p.product_name, CAST(sum(s.quantity) AS BIGINT) AS total_sales,
         year(s.sale_date) AS sale_year, st.country
  FROM sale_records s JOIN products p ON s.product_id = p.product_id
  JOIN stores st ON s.store_id = st.store_id
  GROUP BY p.product_id, p.product_name, year(s.sale_date), st.country),
r AS (
  SELECT *, rank() OVER (PARTITION BY country, sale_year ORDER BY total_sales ASC NULLS FIRST) AS rk
  FROM a)
SELECT product_id, product_name, total_sales, sale_year, country, CAST(rk AS BIGINT) AS rank
FROM r WHERE rk = 1
"""


def _lifecycle_bucket(launch, sold, edges: Sequence[int]):
    """Label of the first interval between ``edges`` that holds the sale, both ends included."""
    ends = [F.add_months(launch, n) for n in edges]
    bucket = F.when((launch <= sold) & (sold <= ends[0]), f"0-{edges[0]} months")
    for low, high, start, end in zip(edges, edges[1:], ends, ends[1:]):
        bucket = bucket.when((start <= sold) & (sold <= end), f"{low}-{high} months")
    return bucket.otherwise(f"{edges[-1]}+ months")


def product_lifecycle_units(spark: SparkSession, source: "str | RetailTables",
                            edges: Sequence[int] = (6, 12, 18)) -> DataFrame:
    """Units per product name by age at sale, in months after launch: 0-6, 6-12, 12-18 or 18+ by default.

    ``edges`` are rising whole months.  They are computed from the launch date
    (month ends clamp) and overlap; the first matching bucket wins, so a
    boundary day falls in the younger bucket.  Sales before launch and NULL
    dates fall in the last one.
    """
    if not edges or any(low >= high for low, high in zip((0, *edges), edges)):
        raise ValueError("edges must be positive and rising")
    t = retail_tables(spark, source)
    products = dimension(t, "products", t.products.select("product_id", "product_name",
                                                          "launch_date"))
    daily = _daily_units(t)
    return (daily.join(products, "product_id")
            .groupBy("product_name",
                     _lifecycle_bucket(F.col("launch_date"), F.col("sale_date"), edges)
                     .alias("launch_sale_interval"))
            .agg(F.sum("units").alias("total_sales"))
            .orderBy(F.col("product_name").asc_nulls_first(),
                     F.col("total_sales").desc_nulls_last(), "launch_sale_interval"))


PRODUCT_LIFECYCLE_UNITS_SQL = """
WITH j AS (
  SELECT p.product_name, s.quantity, s.sale_date AS d, p.launch_date AS l,
         CAST(p.launch_date + INTERVAL 6 MONTH AS DATE) AS e6,
         CAST(p.launch_date + INTERVAL 12 MONTH AS DATE) AS e12,
         CAST(p.launch_date + INTERVAL 18 MONTH AS DATE) AS e18
  FROM products p JOIN sale_records s ON p.product_id = s.product_id)
SELECT product_name,
  CASE WHEN l <= d AND d <= e6 THEN '0-6 months'
       WHEN e6 <= d AND d <= e12 THEN '6-12 months'
       WHEN e12 <= d AND d <= e18 THEN '12-18 months'
       ELSE '18+ months' END AS launch_sale_interval,
  CAST(sum(quantity) AS BIGINT) AS total_sales
FROM j GROUP BY 1, 2
ORDER BY product_name, total_sales DESC
"""


def first_six_months_share(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Per product name, the percentage of units sold within six months of launch."""
    t = retail_tables(spark, source)
    products = dimension(t, "products", t.products.select("product_id", "product_name",
                                                          "launch_date"))
    daily = _daily_units(t)
    early = ((F.col("launch_date") <= F.col("sale_date"))
             & (F.col("sale_date") <= F.add_months("launch_date", 6)))
    return (daily.join(products, "product_id")
            .groupBy("product_name")
            .agg(F.sum("units").alias("units"),
                 F.coalesce(F.sum(F.when(early, F.col("units"))), F.lit(0)).cast("bigint")
                 .alias("early_units"))
            .withColumn("early_share", rounded_ratio("early_units", "units", 2)))


FIRST_SIX_MONTHS_SHARE_SQL = """
WITH j AS (
  SELECT p.product_name, s.quantity,
         (p.launch_date <= s.sale_date
          AND s.sale_date <= CAST(p.launch_date + INTERVAL 6 MONTH AS DATE)) AS early
  FROM products p JOIN sale_records s ON p.product_id = s.product_id),
a AS (
  SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(coalesce(sum(quantity) FILTER (WHERE early), 0) AS BIGINT) AS early_units
  FROM j GROUP BY product_name)
SELECT *, CASE WHEN units <> 0 THEN
  sign(early_units) * sign(units)
  * CAST((abs(early_units) * 20000 + abs(units)) // (2 * abs(units)) AS DOUBLE) / 100 END
  AS early_share
FROM a
"""


def product_revenue(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Units, revenue and sale rows of every sold (product_id, product_name)."""
    t = retail_tables(spark, source)
    return _product_revenue(t).select(
        "product_id", "product_name", "units",
        F.col("revenue").cast("double").alias("revenue"), "sale_lines")


PRODUCT_REVENUE_SQL = """
SELECT p.product_id, p.product_name, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(sum(s.quantity * p.price) AS DOUBLE) AS revenue, count(*) AS sale_lines
FROM products p JOIN sale_records s ON p.product_id = s.product_id
GROUP BY p.product_id, p.product_name
"""


def product_sales_span(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """First and last sale date, active days, units and rows per product id seen in sales."""
    t = retail_tables(spark, source)
    return (t.sale_records.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.min("sale_date").alias("first_sale_date"),
                 F.max("sale_date").alias("last_sale_date"),
                 F.sum("quantity").alias("units"),
                 F.count(F.lit(1)).alias("sale_lines"))
            .select("product_id", "first_sale_date", "last_sale_date",
                    (F.datediff("last_sale_date", "first_sale_date") + 1).alias("active_days"),
                    "units", "sale_lines"))


PRODUCT_SALES_SPAN_SQL = """
SELECT product_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       CAST(date_diff('day', min(sale_date), max(sale_date)) + 1 AS INTEGER) AS active_days,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sale_lines
FROM sale_records WHERE product_id IS NOT NULL GROUP BY product_id
"""


def top_products_per_category(spark: SparkSession, source: "str | RetailTables",
                              k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each category; ties kept, ranks skip."""
    t = retail_tables(spark, source)
    products = dimension(t, "products", t.products.select(
        "product_id", "product_name", "category_id", "price"))
    categories = dimension(t, "categories", t.categories.select("category_id", "category_name"))
    revenue = (_units_per_product(t.sale_records).join(products, "product_id")
               .join(categories, "category_id")
               .groupBy("category_id", "category_name", "product_id", "product_name")
               .agg(F.sum(F.col("price") * F.col("units")).alias("revenue")))
    return (ranked(revenue, ["category_id", "category_name"], "revenue", descending=True,
                   max_rank=k)
            .select("category_id", "category_name", "product_id", "product_name",
                    F.col("revenue").cast("double").alias("revenue"),
                    F.col("rank").cast("bigint").alias("rank")))


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH r AS (
  SELECT c.category_id, c.category_name, p.product_id, p.product_name,
         sum(s.quantity * p.price) AS revenue
  FROM categories c JOIN products p ON c.category_id = p.category_id
  JOIN sale_records s ON p.product_id = s.product_id
  GROUP BY 1, 2, 3, 4),
k AS (
  SELECT *, rank() OVER (PARTITION BY category_id, category_name
                         ORDER BY revenue DESC NULLS LAST) AS rk FROM r)
SELECT category_id, category_name, product_id, product_name, CAST(revenue AS DOUBLE) AS revenue,
       CAST(rk AS BIGINT) AS rank
FROM k WHERE rk <= 3
"""


def _revenue_tiles(t: RetailTables, tiles: int) -> tuple[DataFrame, DataFrame]:
    groups = _product_revenue(t).select("revenue")
    per_tile = equal_count_tiles(groups, "revenue", tiles)
    grand = groups.agg(F.sum("revenue").alias("grand"))
    return per_tile, grand


def revenue_by_product_quantile(spark: SparkSession, source: "str | RetailTables",
                                tiles: int = 5) -> DataFrame:
    """Sold products cut into ``tiles`` equal-count revenue tiles, best first.

    Per tile: its number, product count, revenue, the grand total and the
    tile's share as text with two decimals and ``%``.  The tiling never puts
    the whole catalogue in one task.
    """
    t = retail_tables(spark, source)
    per_tile, grand = _revenue_tiles(t, tiles)
    return (per_tile.crossJoin(F.broadcast(grand))
            .select(F.col("tile").alias("sales_percentile"),
                    F.col("rows").alias("product_count"),
                    F.col("total").cast("double").alias("sales_by_group"),
                    F.col("grand").cast("double").alias("grand_total_sales"),
                    percent_text(rounded_ratio("total", "grand", 2))
                    .alias("percentage_contribution"))
            .orderBy("sales_percentile"))


REVENUE_BY_PRODUCT_QUANTILE_SQL = """
WITH r AS (
  SELECT p.product_id, p.product_name, sum(s.quantity * p.price) AS revenue
  FROM products p JOIN sale_records s ON p.product_id = s.product_id
  GROUP BY 1, 2),
t AS (SELECT revenue, ntile(5) OVER (ORDER BY revenue DESC NULLS LAST) AS tile FROM r),
g AS (SELECT tile, count(*) AS product_count, sum(revenue) AS rev FROM t GROUP BY tile),
tot AS (SELECT sum(revenue) AS grand FROM r),
c AS (
  SELECT g.*, tot.grand, CAST(rev * 100 AS HUGEINT) AS rc, CAST(grand * 100 AS HUGEINT) AS gc
  FROM g, tot)
SELECT tile AS sales_percentile, product_count, CAST(rev AS DOUBLE) AS sales_by_group,
       CAST(grand AS DOUBLE) AS grand_total_sales,
       CASE WHEN gc <> 0 AND rc IS NOT NULL THEN
         printf('%.2f', sign(rc) * sign(gc)
                * CAST((abs(rc) * 20000 + abs(gc)) // (2 * abs(gc)) AS DOUBLE) / 100) || '%'
       END AS percentage_contribution
FROM c ORDER BY tile
"""


def large_catalogue_revenue_tiles(spark: SparkSession, source: "str | RetailTables",
                                  tiles: int = 5) -> DataFrame:
    """``revenue_by_product_quantile`` for catalogues of any size; identical rows.

    Both reports share the distributed tiling, which only ever gathers
    per-bucket totals in one place.
    """
    return revenue_by_product_quantile(spark, source, tiles)


LARGE_CATALOGUE_REVENUE_TILES_SQL = REVENUE_BY_PRODUCT_QUANTILE_SQL


def pareto_check(spark: SparkSession, source: "str | RetailTables", tiles: int = 5,
                 min_share: float = 60) -> DataFrame:
    """Whether the top revenue tile earns at least ``min_share`` percent of all revenue.

    ``top_share`` is rounded to 2 decimals; the test uses the unrounded share.
    Both are NULL when total revenue is 0 or NULL.
    """
    t = retail_tables(spark, source)
    per_tile, grand = _revenue_tiles(t, tiles)
    top = per_tile.agg(F.sum(F.when(F.col("tile") == 1, F.col("total"))).alias("top"))
    ms = F.lit(Decimal(str(min_share)))
    top100, total = F.col("top") * 100, F.col("grand")
    meets = (F.when(total > 0, top100 >= ms * total)
             .when(total < 0, top100 <= ms * total))
    return top.crossJoin(F.broadcast(grand)).select(
        rounded_ratio("top", "grand", 2).alias("top_share"),
        meets.alias("meets_threshold"))


PARETO_CHECK_SQL = """
WITH r AS (
  SELECT p.product_id, p.product_name, sum(s.quantity * p.price) AS revenue
  FROM products p JOIN sale_records s ON p.product_id = s.product_id
  GROUP BY 1, 2),
t AS (SELECT revenue, ntile(5) OVER (ORDER BY revenue DESC NULLS LAST) AS tile FROM r),
x AS (
  SELECT (SELECT sum(revenue) FROM t WHERE tile = 1) AS top, (SELECT sum(revenue) FROM r) AS grand),
c AS (SELECT *, CAST(top * 100 AS HUGEINT) AS tc, CAST(grand * 100 AS HUGEINT) AS gc FROM x)
SELECT
  CASE WHEN gc <> 0 THEN
    sign(tc) * sign(gc) * CAST((abs(tc) * 20000 + abs(gc)) // (2 * abs(gc)) AS DOUBLE) / 100
  END AS top_share,
  CASE WHEN grand > 0 THEN top * 100 >= 60 * grand
       WHEN grand < 0 THEN top * 100 <= 60 * grand END AS meets_threshold
FROM c
"""

"""Time trends: monthly units, yearly growth, running revenue and year-over-year change.

Revenue is summed as exact decimals and only turned into doubles or text at
the end.  Windows (previous year, running totals) run on rows already
aggregated to one per store and period, so a hot store contributes a few
dozen rows to its window partition, not its sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.functions import in_month, in_years, rounded_ratio, thousands
from storelens.operators import dealt, dimension
from storelens.sources import RetailTables, retail_tables

GROWTH, DECLINE = "GROWTH", "DECLINE"


def units_in_month(spark: SparkSession, source: "str | RetailTables", year: int = 2023,
                   month: int = 12) -> DataFrame:
    """Units sold in one calendar month: one row, NULL when nothing was sold."""
    t = retail_tables(spark, source)
    return (t.sale_records.where(in_month("sale_date", year, month))
            .agg(F.sum("quantity").alias("total_sales")))


UNITS_IN_MONTH_SQL = """
SELECT CAST(sum(quantity) AS BIGINT) AS total_sales FROM sale_records
WHERE year(sale_date) = 2023 AND month(sale_date) = 12
"""


def sale_count_in_month(spark: SparkSession, source: "str | RetailTables", year: int = 2023,
                        month: int = 12) -> DataFrame:
    """Number of sale rows, copies included, dated in one calendar month."""
    t = retail_tables(spark, source)
    return (t.sale_records.where(in_month("sale_date", year, month))
            .agg(F.count(F.lit(1)).alias("sale_count")))


SALE_COUNT_IN_MONTH_SQL = """
SELECT count(*) AS sale_count FROM sale_records
WHERE year(sale_date) = 2023 AND month(sale_date) = 12
"""


def high_volume_months(spark: SparkSession, source: "str | RetailTables",
                       country: str = "USA", years: Sequence[int] = (2022, 2023, 2024),
                       min_units: int = 1000) -> DataFrame:
    """Months (``MM-yyyy``) in which one country's stores sold more than ``min_units``.

    The month labels sort as text, so ``02-2024`` precedes ``03-2023``.
    """
    t = retail_tables(spark, source)
    stores = dimension(t, "stores", t.stores.where(F.col("country") == country)
                       .select("store_id"))
    return (t.sale_records.where(in_years("sale_date", years))
            .select("store_id", "sale_date", "quantity")
            .join(stores, "store_id")
            .groupBy(F.date_format("sale_date", "MM-yyyy").alias("month"))
            .agg(F.sum("quantity").alias("total_sales"))
            .where(F.col("total_sales") > min_units)
            .orderBy("month"))


HIGH_VOLUME_MONTHS_SQL = """
SELECT strftime(s.sale_date, '%m-%Y') AS month, CAST(sum(s.quantity) AS BIGINT) AS total_sales
FROM sale_records s JOIN stores st ON s.store_id = st.store_id
WHERE st.country = 'USA' AND year(s.sale_date) IN (2022, 2023, 2024)
GROUP BY 1 HAVING sum(s.quantity) > 1000
ORDER BY month
"""


def _priced_sales(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    """Sale rows joined to product rows: store_id, sale_date, quantity, line revenue."""
    products = dimension(t, "products", t.products.select("product_id", "price"))
    sales = t.sale_records if sales is None else sales
    return (sales.select("store_id", "product_id", "sale_date", "quantity")
            .join(products, "product_id")
            .select("store_id", "sale_date", "quantity",
                    (F.col("quantity") * F.col("price")).alias("line_revenue")))


def _store_period_revenue(t: RetailTables, periods: Sequence, sales: DataFrame | None = None
                          ) -> DataFrame:
    """Revenue (decimal) and units per (store_id, store_name, *periods).

    Units are summed per product before prices join, so no single sale row
    moves by its product.  They are first dealt by store and product: most
    sums are of few rows, and summing within each part of the files would
    hold nearly all of its rows.
    """
    sold = dealt(t, t.sale_records if sales is None else sales, "store_id", "product_id").groupBy("store_id", "product_id", *periods).agg(F.sum("quantity").alias("units"))
    names = [c for c in sold.columns if c not in ("store_id", "product_id", "units")]
    products = dimension(t, "products", t.products.select("product_id", "price"))
    per_id = (sold.join(products, "product_id").groupBy("store_id", *names)
              .agg(F.sum(F.col("units") * F.col("price")).alias("revenue"), F.sum("units").alias("units")))
    stores = dimension(t, "stores", t.stores.select("store_id", "store_name"))
    keys = [F.col(c) for c in per_id.columns if c not in ("store_id", "revenue", "units")]
    return (per_id.join(stores, "store_id")
            .groupBy("store_id", "store_name", *keys)
            .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))


def _yearly(t: RetailTables) -> DataFrame:
    return _store_period_revenue(t, [F.year("sale_date").cast("bigint").alias("year")])


def store_yearly_revenue(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Revenue and units per (store_id, store_name, sale year), NULL year a group."""
    t = retail_tables(spark, source)
    return _yearly(t).select("store_id", "store_name", "year",
                             F.col("revenue").cast("double").alias("revenue"), "units")


STORE_YEARLY_REVENUE_SQL = """
SELECT st.store_id, st.store_name, year(s.sale_date) AS year,
       CAST(sum(s.quantity * p.price) AS DOUBLE) AS revenue, CAST(sum(s.quantity) AS BIGINT) AS units
FROM stores st JOIN sale_records s ON st.store_id = s.store_id
JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3
"""


def _growth(t: RetailTables) -> DataFrame:
    """Numeric growth rows: each store-year against the preceding row of its store name."""
    w = Window.partitionBy("store_name").orderBy(F.col("year").asc_nulls_first(), "store_id")
    with_prev = _yearly(t).withColumn("previous", F.lag("revenue").over(w))
    rate = rounded_ratio(F.col("revenue") - F.col("previous"), F.col("previous"), 2)
    return (with_prev.where(F.col("previous").isNotNull())
            .withColumn("growth_rate", rate)
            .withColumn("status", F.when(F.col("growth_rate") > 0, GROWTH).otherwise(DECLINE)))


def store_yearly_growth(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Revenue change of each store-year against the preceding year row of its store name.

    Stores sharing a name are one sequence, ordered by year then store id;
    gaps between years are bridged and the first row is dropped.  The rate is
    in percent, 2 decimals, NULL when the previous revenue is 0; the label is
    ``GROWTH`` only for a positive rounded rate.  Revenues print as whole
    numbers with thousands separators.
    """
    t = retail_tables(spark, source)
    return (_growth(t)
            .select("store_id", "store_name", "year",
                    thousands("revenue").alias("current_year_sales"),
                    thousands("previous").alias("previous_year_sales"),
                    "growth_rate", "status")
            .orderBy(F.col("store_name").asc_nulls_first(), F.col("year").asc_nulls_first(),
                     "store_id"))


_GROWTH_CTE = """
WITH r AS (
  SELECT st.store_id, st.store_name, year(s.sale_date) AS year, sum(s.quantity * p.price) AS revenue
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id
  JOIN products p ON s.product_id = p.product_id
  GROUP BY 1, 2, 3),
l AS (
  SELECT *, lag(revenue) OVER (PARTITION BY store_name ORDER BY year NULLS FIRST, store_id)
    AS previous
  FROM r),
c AS (
  SELECT *, CAST((revenue - previous) * 100 AS HUGEINT) AS nc, CAST(previous * 100 AS HUGEINT) AS dc
  FROM l WHERE previous IS NOT NULL),
g AS (
  SELECT *, CASE WHEN dc <> 0 THEN
    sign(nc) * sign(dc) * CAST((abs(nc) * 20000 + abs(dc)) // (2 * abs(dc)) AS DOUBLE) / 100
    END AS growth_rate
  FROM c)
"""

STORE_YEARLY_GROWTH_SQL = _GROWTH_CTE + """
SELECT store_id, store_name, year,
       format('{:,}', CAST(round(revenue, 0) AS HUGEINT)) AS current_year_sales,
       format('{:,}', CAST(round(previous, 0) AS HUGEINT)) AS previous_year_sales,
       growth_rate, CASE WHEN growth_rate > 0 THEN 'GROWTH' ELSE 'DECLINE' END AS status
FROM g ORDER BY store_name, year, store_id
"""


def growth_status_share(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Share of ``store_yearly_growth`` rows per status, 2 decimals.

    Counts store-years, not stores.
    """
    t = retail_tables(spark, source)
    counts = _growth(t).groupBy("status").agg(F.count(F.lit(1)).alias("stores"))
    # At most two rows, so the unpartitioned window is trivially small.
    return (counts.withColumn("total_stores", F.sum("stores").over(Window.partitionBy()))
            .withColumn("percentage_share", rounded_ratio("stores", "total_stores", 2)))


GROWTH_STATUS_SHARE_SQL = _GROWTH_CTE + """,
s AS (
  SELECT CASE WHEN growth_rate > 0 THEN 'GROWTH' ELSE 'DECLINE' END AS status, count(*) AS stores
  FROM g GROUP BY 1),
t AS (SELECT *, sum(stores) OVER () AS total FROM s)
SELECT status, stores, CAST(total AS BIGINT) AS total_stores,
       CAST((stores * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage_share
FROM t
"""


def growing_store_share(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Share of stores that are growing and declining, each counted once.

    A store's label compares its latest year with revenue with the recorded
    year before it; stores with one year count nowhere.  Stores are told apart
    by id, whatever their names.
    """
    t = retail_tables(spark, source)
    years = (_yearly(t).where("year is not null").groupBy("store_id", "year").agg(F.sum("revenue").alias("revenue"))
             .where("revenue is not null"))
    latest = years.groupBy("store_id").agg(F.sort_array(F.collect_list(F.struct("year", "revenue")), asc=False).alias("y"))
    now, previous = F.col("y")[0]["revenue"], F.get("y", F.lit(1))["revenue"]
    rate = rounded_ratio(now - previous, previous, 2)
    counts = (latest.where(F.size("y") > 1).groupBy(F.when(rate > 0, GROWTH).otherwise(DECLINE).alias("status"))
              .agg(F.count(F.lit(1)).alias("stores")))
    return (counts.withColumn("total_stores", F.sum("stores").over(Window.partitionBy()))
            .withColumn("percentage_share", rounded_ratio("stores", "total_stores", 2)))


GROWING_STORE_SHARE_SQL = """
WITH r AS (
  SELECT s.store_id, year(s.sale_date) AS y, sum(s.quantity * p.price) AS revenue
  FROM stores st JOIN sale_records s USING (store_id) JOIN products p USING (product_id)
  WHERE s.sale_date IS NOT NULL GROUP BY 1, 2 HAVING sum(s.quantity * p.price) IS NOT NULL),
l AS (
  SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY y) AS previous,
         row_number() OVER (PARTITION BY store_id ORDER BY y DESC) AS k FROM r),
s AS (
  SELECT CASE WHEN previous <> 0 AND (revenue - previous) * 20000 / abs(previous) * sign(previous) >= 1
    THEN 'GROWTH' ELSE 'DECLINE' END AS status, count(*) AS stores
  FROM l WHERE k = 1 AND previous IS NOT NULL GROUP BY 1),
t AS (SELECT *, sum(stores) OVER () AS total FROM s)
SELECT status, stores, CAST(total AS BIGINT) AS total_stores,
       CAST((stores * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage_share FROM t
"""


def _monthly(t: RetailTables, years: Sequence[int] | None, drop_null_dates: bool) -> DataFrame:
    sales = t.sale_records
    if years is not None:
        sales = sales.where(in_years("sale_date", years))
    elif drop_null_dates:
        sales = sales.where(F.col("sale_date").isNotNull())
    monthly = _store_period_revenue(
        t, [F.year("sale_date").cast("bigint").alias("year"),
            F.month("sale_date").cast("bigint").alias("month_number")], sales)
    # Running total per store id over every row at or before this month,
    # other names of the same id included (RANGE frame with peers).
    w = (Window.partitionBy("store_id")
         .orderBy(F.col("year").asc_nulls_first(), F.col("month_number").asc_nulls_first())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_total", F.sum("revenue").over(w))


def store_running_revenue(spark: SparkSession, source: "str | RetailTables",
                          years: Sequence[int] | None = None) -> DataFrame:
    """Monthly revenue per store and its never-resetting running total, as text.

    The running total adds every month of the store id up to this one, both
    names of one id included.  ``years`` limits the sales before the window.
    """
    t = retail_tables(spark, source)
    return (_monthly(t, years, drop_null_dates=False)
            .orderBy(F.col("store_name").asc_nulls_first(), F.col("year").asc_nulls_first(),
                     F.col("month_number").asc_nulls_first(), "store_id")
            .select("store_id", "store_name",
                    F.date_format(F.make_date(F.col("year").cast("int"),
                                              F.col("month_number").cast("int"), F.lit(1)),
                                  "MMMM").alias("month"),
                    "year", thousands("revenue").alias("revenue"),
                    thousands("running_total").alias("running_total")))


STORE_RUNNING_REVENUE_SQL = """
WITH m AS (
  SELECT st.store_id, st.store_name, year(s.sale_date) AS year, month(s.sale_date) AS mn,
         sum(s.quantity * p.price) AS revenue
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id
  JOIN products p ON s.product_id = p.product_id
  GROUP BY 1, 2, 3, 4),
r AS (
  SELECT *, sum(revenue) OVER (PARTITION BY store_id ORDER BY year NULLS FIRST, mn NULLS FIRST)
    AS running_total
  FROM m)
SELECT store_id, store_name, monthname(make_date(year, mn, 1)) AS month, year,
       format('{:,}', CAST(round(revenue, 0) AS HUGEINT)) AS revenue,
       format('{:,}', CAST(round(running_total, 0) AS HUGEINT)) AS running_total
FROM r ORDER BY store_name, year, mn
"""


def store_month_revenue(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Numeric monthly revenue per store with its never-resetting running total.

    NULL sale dates are left out.  A store's last running total equals its
    total revenue.
    """
    t = retail_tables(spark, source)
    return _monthly(t, None, drop_null_dates=True).select(
        "store_id", "store_name", "year", "month_number",
        F.col("revenue").cast("double").alias("revenue"),
        F.col("running_total").cast("double").alias("running_total"))


STORE_MONTH_REVENUE_SQL = """
WITH m AS (
  SELECT st.store_id, st.store_name, year(s.sale_date) AS year, month(s.sale_date) AS month_number,
         sum(s.quantity * p.price) AS revenue
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id
  JOIN products p ON s.product_id = p.product_id
  WHERE s.sale_date IS NOT NULL
  GROUP BY 1, 2, 3, 4)
SELECT store_id, store_name, year, month_number, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY year, month_number) AS DOUBLE)
         AS running_total
FROM m
"""


def yoy_growth_by_country(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Revenue per (country, year) against the same country's previous calendar year.

    The previous revenue is NULL when that year has no row; the change is in
    percent, 2 decimals, NULL when the previous revenue is NULL or 0.
    """
    t = retail_tables(spark, source)
    sales = t.sale_records.where(F.col("sale_date").isNotNull())
    per_store = (_priced_sales(t, sales)
                 .groupBy("store_id", F.year("sale_date").cast("bigint").alias("year"))
                 .agg(F.sum("line_revenue").alias("revenue")))
    stores = dimension(t, "stores", t.stores.select("store_id", "country"))
    yearly = (per_store.join(stores, "store_id").groupBy("country", "year")
              .agg(F.sum("revenue").alias("revenue")))
    w = Window.partitionBy("country").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    return (yearly.withColumn("previous", prev)
            .select("country", "year", F.col("revenue").cast("double").alias("revenue"),
                    F.col("previous").cast("double").alias("previous_revenue"),
                    rounded_ratio(F.col("revenue") - F.col("previous"), F.col("previous"), 2)
                    .alias("growth_pct")))


YOY_GROWTH_BY_COUNTRY_SQL = """
WITH y AS (
  SELECT st.country, year(s.sale_date) AS year, sum(s.quantity * p.price) AS revenue
  FROM stores st JOIN sale_records s ON st.store_id = s.store_id
  JOIN products p ON s.product_id = p.product_id
  WHERE s.sale_date IS NOT NULL
  GROUP BY 1, 2),
j AS (
  SELECT a.*, b.revenue AS previous FROM y a
  LEFT JOIN y b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1),
c AS (
  SELECT *, CAST((revenue - previous) * 100 AS HUGEINT) AS nc, CAST(previous * 100 AS HUGEINT) AS dc
  FROM j)
SELECT country, year, CAST(revenue AS DOUBLE) AS revenue, CAST(previous AS DOUBLE) AS previous_revenue,
  CASE WHEN dc <> 0 THEN
    sign(nc) * sign(dc) * CAST((abs(nc) * 20000 + abs(dc)) // (2 * abs(dc)) AS DOUBLE) / 100
  END AS growth_pct
FROM c
"""


def units_by_store_month_pivot(spark: SparkSession, source: "str | RetailTables",
                               year: int = 2023) -> DataFrame:
    """One row per store id (NULL a row) with units in each month of ``year`` and the total."""
    t = retail_tables(spark, source)
    sales = t.sale_records.where(in_years("sale_date", [year]))
    month = F.month("sale_date")
    cells = [F.sum(F.when(month == m, F.col("quantity"))).alias(f"m{m:02d}") for m in range(1, 13)]
    return sales.groupBy("store_id").agg(*cells, F.sum("quantity").alias("total"))


UNITS_BY_STORE_MONTH_PIVOT_SQL = "SELECT store_id, " + ", ".join(
    f"CAST(sum(quantity) FILTER (WHERE month(sale_date) = {m}) AS BIGINT) AS m{m:02d}"
    for m in range(1, 13)) + """, CAST(sum(quantity) AS BIGINT) AS total
FROM sale_records WHERE year(sale_date) = 2023 GROUP BY store_id
"""

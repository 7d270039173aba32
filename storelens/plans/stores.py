"""Store reports: head counts, units sold and best selling days.

Every report reads the stored rows as they are: copies count, a store id
stored twice joins twice, NULL keys join nothing.  Sales are joined to the
stores dimension before aggregating; the dimension is broadcast when its
stored size is proven small, so the sales table is never shuffled whole and
the flagship store, however hot, is pre-aggregated on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import in_years, weekday_name
from storelens.operators import dimension, ranked, top_rows
from storelens.sources import RetailTables, retail_tables


def stores_per_country(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Number of stores rows per country, NULL a group of its own, largest first."""
    t = retail_tables(spark, source)
    return (t.stores.groupBy("country")
            .agg(F.count(F.lit(1)).alias("total_stores"))
            .orderBy(F.col("total_stores").desc(), F.col("country").asc_nulls_first()))


STORES_PER_COUNTRY_SQL = """
SELECT country, count(*) AS total_stores
FROM stores GROUP BY country
ORDER BY total_stores DESC, country NULLS FIRST
"""


def _store_units(t: RetailTables, sales: DataFrame, name: str) -> DataFrame:
    stores = dimension(t, "stores", t.stores.select("store_id", "store_name"))
    return (sales.select("store_id", "quantity")
            .join(stores, "store_id")
            .groupBy("store_id", "store_name")
            .agg(F.sum("quantity").alias(name)))


def units_by_store(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """All-time units per (store_id, store_name); stores without sales are absent."""
    t = retail_tables(spark, source)
    return (_store_units(t, t.sale_records, "total_units_sold")
            .orderBy(F.col("total_units_sold").desc_nulls_last(), "store_id", "store_name"))


UNITS_BY_STORE_SQL = """
SELECT st.store_id, st.store_name, CAST(sum(s.quantity) AS BIGINT) AS total_units_sold
FROM sale_records s JOIN stores st ON s.store_id = st.store_id
GROUP BY st.store_id, st.store_name
ORDER BY total_units_sold DESC NULLS LAST
"""


def store_units_in_year(spark: SparkSession, source: "str | RetailTables",
                        year: int = 2023) -> DataFrame:
    """Units per (store_id, store_name) over sales dated in ``year``."""
    t = retail_tables(spark, source)
    sales = t.sale_records.where(in_years("sale_date", [year]))
    return (_store_units(t, sales, "total_sales")
            .orderBy(F.col("total_sales").desc_nulls_last(), "store_id", "store_name"))


STORE_UNITS_IN_YEAR_SQL = """
SELECT st.store_id, st.store_name, CAST(sum(s.quantity) AS BIGINT) AS total_sales
FROM sale_records s JOIN stores st ON s.store_id = st.store_id
WHERE year(s.sale_date) = 2023
GROUP BY st.store_id, st.store_name
ORDER BY total_sales DESC NULLS LAST
"""


def top_store_in_year(spark: SparkSession, source: "str | RetailTables",
                      year: int = 2023) -> DataFrame:
    """The store rows of ``store_units_in_year`` with the largest total; ties kept."""
    t = retail_tables(spark, source)
    sales = t.sale_records.where(in_years("sale_date", [year]))
    return top_rows(_store_units(t, sales, "total_sales"), "total_sales")


TOP_STORE_IN_YEAR_SQL = """
WITH u AS (
  SELECT st.store_id, st.store_name, CAST(sum(s.quantity) AS BIGINT) AS total_sales
  FROM sale_records s JOIN stores st ON s.store_id = st.store_id
  WHERE year(s.sale_date) = 2023
  GROUP BY st.store_id, st.store_name)
SELECT * FROM u WHERE total_sales = (SELECT max(total_sales) FROM u)
"""


def best_weekday_by_store(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Per store_id, the weekday name(s) with the most units; ties kept.

    Rows of one store id under two names compete together; a NULL total
    ranks below every number.
    """
    t = retail_tables(spark, source)
    stores = dimension(t, "stores", t.stores.select("store_id", "store_name"))
    per_day = (t.sale_records.select("store_id", "sale_date", "quantity")
               .join(stores, "store_id")
               .groupBy("store_id", "store_name",
                        weekday_name("sale_date").alias("best_selling_day"))
               .agg(F.sum("quantity").alias("total_sales")))
    return ranked(per_day, ["store_id"], "total_sales", descending=True).drop("rank")


BEST_WEEKDAY_BY_STORE_SQL = """
WITH d AS (
  SELECT st.store_id, st.store_name, dayname(s.sale_date) AS best_selling_day,
         CAST(sum(s.quantity) AS BIGINT) AS total_sales
  FROM sale_records s JOIN stores st ON s.store_id = st.store_id
  GROUP BY st.store_id, st.store_name, dayname(s.sale_date)),
r AS (
  SELECT *, rank() OVER (PARTITION BY store_id ORDER BY total_sales DESC NULLS LAST) AS rk FROM d)
SELECT store_id, store_name, best_selling_day, total_sales FROM r WHERE rk = 1
"""

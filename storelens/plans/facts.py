"""Fact tables, keyed merges and the store scorecard.

Dimensions are reduced to one row per id before they enrich a fact (the row
smallest on its other columns, NULL last), so enrichment never multiplies
fact rows.  Fact tables are written partitioned by calendar period, each run as
a new version.  A period shows the rows of the last run that produced it, so
rerunning a build leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import rounded_ratio
from storelens.operators import (
    claims_per_sale,
    dealt_by_sale,
    hashed_claims,
    dimension,
    dimension_survivors,
    first_arrival,
    first_per_key,
    left_join_spreading_nulls,
)
from storelens.operators.merge import merge_into
from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import output_path, replace_table

from .current import CLAIM_TIES, SALE_TIES


SALES_FACT_COLUMNS = (
    "sale_id", "sale_date", "sale_year", "sale_month", "store_id", "store_name", "country",
    "product_id", "product_name", "category_id", "category_name", "price", "quantity",
    "revenue", "loaded_at")

CLAIMS_FACT_COLUMNS = (
    "claim_id", "claim_date", "claim_year", "sale_id", "repair_status", "sale_date",
    "store_id", "product_id", "quantity", "days_to_claim", "loaded_at")


def _write_periods(df: DataFrame, folder: str, table: str, periods: list[str]) -> DataFrame:
    """Write ``df`` partitioned by ``periods``, each of which it replaces in ``table``.

    The rebalance hint shuffles rows by period so that each period is written
    by a few tasks in files of a sensible size, instead of every task writing
    a small file into every period; adaptive execution splits a busy period
    over several tasks.
    """
    return replace_table(df.hint("rebalance", *periods), folder, table, *periods)


def sales_fact(t: RetailTables) -> DataFrame:
    """One enriched row per stored sale row, copies included (not written)."""
    stores = dimension(t, "stores", dimension_survivors(t.stores, "store_id"))
    categories = dimension(t, "categories",
                           first_per_key(t.categories, "category_id", ["category_name"]))
    products = dimension(t, "products", dimension_survivors(t.products, "product_id")
                         .drop("launch_date"))
    enriched = (t.sale_records
                .join(stores, "store_id", "left")
                .join(products, "product_id", "left")
                .join(categories, "category_id", "left"))
    return enriched.select(
        "sale_id", "sale_date",
        F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"),
        "store_id", "store_name", "country", "product_id", "product_name", "category_id",
        "category_name", "price", "quantity",
        (F.col("quantity") * F.col("price")).cast("decimal(23,2)").alias("revenue"),
        "loaded_at")


def build_sales_fact(spark: SparkSession, source: "str | RetailTables",
                     output: str | None = None) -> DataFrame:
    """Write the enriched sales fact partitioned by sale year and month; return it.

    Store, product and category attributes come from one surviving row per
    id; a NULL or unknown key leaves them NULL and keeps the sale.
    ``revenue`` is ``quantity * price``.
    """
    t = retail_tables(spark, source)
    folder = output_path(spark, "build_sales_fact", output)
    return _write_periods(sales_fact(t), folder, "storelens.build_sales_fact", ["sale_year", "sale_month"]).select(*SALES_FACT_COLUMNS)


_SURVIVORS_SQL = """
st AS (SELECT store_id, store_name, country FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id
    ORDER BY store_name NULLS LAST, country NULLS LAST) AS rn FROM stores) WHERE rn = 1),
pr AS (SELECT product_id, product_name, category_id, launch_date, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
    ORDER BY product_name NULLS LAST, category_id NULLS LAST, launch_date NULLS LAST,
             price NULLS LAST) AS rn FROM products) WHERE rn = 1),
ca AS (SELECT category_id, category_name FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY category_name NULLS LAST) AS rn
  FROM categories) WHERE rn = 1)
"""

BUILD_SALES_FACT_SQL = "WITH " + _SURVIVORS_SQL + """
SELECT s.sale_id, s.sale_date, CAST(year(s.sale_date) AS INTEGER) AS sale_year,
       CAST(month(s.sale_date) AS INTEGER) AS sale_month, s.store_id, st.store_name, st.country,
       s.product_id, pr.product_name, pr.category_id, ca.category_name, pr.price, s.quantity,
       s.quantity * pr.price AS revenue, s.loaded_at
FROM sale_records s LEFT JOIN st ON s.store_id = st.store_id
LEFT JOIN pr ON s.product_id = pr.product_id
LEFT JOIN ca ON pr.category_id = ca.category_id
"""


def claims_fact(t: RetailTables) -> DataFrame:
    """One row per stored claim row with its sale's first-loaded version (not written)."""
    claimed = t.sale_records.join(t.warranty_claims.select("sale_id").distinct(), "sale_id", "left_semi")
    sales = first_arrival(claimed, "sale_id", "loaded_at", SALE_TIES).drop("loaded_at")
    joined = left_join_spreading_nulls(t.warranty_claims, sales, "sale_id")
    return joined.select(
        "claim_id", "claim_date", F.year("claim_date").alias("claim_year"), "sale_id",
        "repair_status", "sale_date", "store_id", "product_id", "quantity",
        F.datediff("claim_date", "sale_date").alias("days_to_claim"), "loaded_at")


def build_claims_fact(spark: SparkSession, source: "str | RetailTables",
                      output: str | None = None) -> DataFrame:
    """Write one row per claim row with its sale and days to claim, partitioned by claim year.

    The sale is the first-loaded version of the claim's sale_id; days are
    negative when the claim is dated first.  Statuses are not cleaned.
    """
    t = retail_tables(spark, source)
    folder = output_path(spark, "build_claims_fact", output)
    return _write_periods(claims_fact(t), folder, "storelens.build_claims_fact", ["claim_year"]).select(*CLAIMS_FACT_COLUMNS)


BUILD_CLAIMS_FACT_SQL = """
WITH fs AS (SELECT sale_id, sale_date, store_id, product_id, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id
    ORDER BY loaded_at, sale_date NULLS LAST, store_id NULLS LAST, product_id NULLS LAST,
             quantity NULLS LAST) AS rn FROM sale_records) WHERE rn = 1)
SELECT w.claim_id, w.claim_date, CAST(year(w.claim_date) AS INTEGER) AS claim_year, w.sale_id,
       w.repair_status, fs.sale_date, fs.store_id, fs.product_id, fs.quantity,
       CAST(date_diff('day', fs.sale_date, w.claim_date) AS INTEGER) AS days_to_claim, w.loaded_at
FROM warranty_claims w LEFT JOIN fs ON w.sale_id = fs.sale_id
"""


def merge_sales_latest(spark: SparkSession, source: "str | RetailTables",
                       target: str | None = None) -> DataFrame:
    """Upsert sale rows into a table keyed by sale_id; the latest loaded version wins.

    Among versions loaded at the same instant the smallest on (sale_date,
    store_id, product_id, quantity), NULL last, wins.  Without a named target
    the rows are merged into a new, empty table.
    """
    t = retail_tables(spark, source)
    path = output_path(spark, "merge_sales_latest", target)
    return merge_into(spark, t.sale_records, path, "sale_id", SALE_TIES,
                      keep="latest")


MERGE_SALES_LATEST_SQL = """
SELECT sale_id, sale_date, store_id, product_id, quantity, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sale_id
    ORDER BY loaded_at DESC, sale_date NULLS LAST, store_id NULLS LAST, product_id NULLS LAST,
             quantity NULLS LAST) AS rn FROM sale_records) WHERE rn = 1
"""


def merge_claims_latest(spark: SparkSession, source: "str | RetailTables",
                        target: str | None = None) -> DataFrame:
    """Upsert claim rows into a table keyed by claim_id so each shows its latest version.

    A ``Pending`` claim re-sent later with its outcome shows the outcome.
    Ties on load time go to the smallest (repair_status, claim_date,
    sale_id), NULL last.
    """
    t = retail_tables(spark, source)
    path = output_path(spark, "merge_claims_latest", target)
    return merge_into(spark, t.warranty_claims, path, "claim_id", CLAIM_TIES,
                      keep="latest")


MERGE_CLAIMS_LATEST_SQL = """
SELECT claim_id, claim_date, sale_id, repair_status, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id
    ORDER BY loaded_at DESC, repair_status NULLS LAST, claim_date NULLS LAST,
             sale_id NULLS LAST) AS rn FROM warranty_claims) WHERE rn = 1
"""


def store_scorecard(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """One row per store id: units, revenue, claims, void and paid claims, paid share.

    Stores and products are reduced to one surviving row per id.  Counts
    are 0 and sums NULL when a store has nothing to count.
    """
    t = retail_tables(spark, source)
    stores = dimension_survivors(t.stores, "store_id")
    products = dimension(t, "products", dimension_survivors(t.products, "product_id")
                         .select("product_id", "price"))
    counts = claims_per_sale(
        dealt_by_sale(t, t.warranty_claims.where(F.col("sale_id").isNotNull())),
        void=F.count_if(F.col("repair_status") == "Warranty Void"),
        paid=F.count_if(F.col("repair_status") == "Paid Repaired"))
    per_sale = (dealt_by_sale(t, t.sale_records.select("sale_id", "store_id", "product_id", "quantity")
                              .join(products, "product_id", "left"))
                .join(hashed_claims(t, counts), "sale_id", "left"))
    per_store = per_sale.groupBy("store_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        F.sum(F.coalesce("claims", F.lit(0))).alias("claims"),
        F.sum(F.coalesce("void", F.lit(0))).alias("void_claims"),
        F.sum(F.coalesce("paid", F.lit(0))).alias("paid_claims"))
    zero = F.lit(0).cast("bigint")
    return (stores.join(per_store, "store_id", "left")
            .select("store_id", "store_name", "country", "units",
                    F.col("revenue").cast("double").alias("revenue"),
                    F.coalesce("claims", zero).alias("claims"),
                    F.coalesce("void_claims", zero).alias("void_claims"),
                    F.coalesce("paid_claims", zero).alias("paid_claims"))
            .withColumn("paid_share", rounded_ratio("paid_claims", "claims", 2)))


STORE_SCORECARD_SQL = "WITH " + _SURVIVORS_SQL + """,
cps AS (
  SELECT sale_id, count(*) AS n,
         count(*) FILTER (WHERE repair_status = 'Warranty Void') AS v,
         count(*) FILTER (WHERE repair_status = 'Paid Repaired') AS p
  FROM warranty_claims WHERE sale_id IS NOT NULL GROUP BY sale_id),
ps AS (
  SELECT s.store_id, sum(s.quantity) AS units, sum(s.quantity * pr.price) AS revenue,
         sum(coalesce(cps.n, 0)) AS claims, sum(coalesce(cps.v, 0)) AS v,
         sum(coalesce(cps.p, 0)) AS p
  FROM sale_records s LEFT JOIN pr ON s.product_id = pr.product_id
  LEFT JOIN cps ON s.sale_id = cps.sale_id
  GROUP BY s.store_id),
j AS (
  SELECT st.store_id, st.store_name, st.country, CAST(ps.units AS BIGINT) AS units,
         CAST(ps.revenue AS DOUBLE) AS revenue, CAST(coalesce(ps.claims, 0) AS BIGINT) AS claims,
         CAST(coalesce(ps.v, 0) AS BIGINT) AS void_claims,
         CAST(coalesce(ps.p, 0) AS BIGINT) AS paid_claims
  FROM st LEFT JOIN ps ON st.store_id = ps.store_id)
SELECT *, CASE WHEN claims > 0 THEN
  CAST((paid_claims * 20000 + claims) // (2 * claims) AS DOUBLE) / 100 END AS paid_share
FROM j
"""

"""The cleaned warehouse and the cube behind a sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import dimension, dimension_survivors, left_join_spreading_nulls
from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import add_version, output_path, publish, replace_table

from .current import CURRENT_ROWS, current_claims, current_products, current_sales
from .quality import VALID_STATUSES

DIMENSIONS = {"categories": "category_id", "stores": "store_id", "products": "product_id"}


def _known(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key, F.lit(True).alias(name))


def build_clean_warehouse(spark: SparkSession, source: "str | RetailTables", output: str | None = None) -> DataFrame:
    """Write all five tables with one valid row per key, and count what happened to every row.

    Sales and claims are written once, with ``quarantined`` and the
    ``reason``.  Claims are checked against the clean sales, so no clean row
    points to a missing one.  When all five are complete, they replace the
    tables ``storelens.clean_<table>``.
    """
    t = retail_tables(spark, source)
    folder = output_path(spark, "build_clean_warehouse", output)
    paths, schemas = {}, {}

    def add(name: str, rows: DataFrame) -> None:
        paths[name], schemas[name] = add_version(rows, f"{folder}/{name}"), rows.schema

    def stored(name: str) -> DataFrame:
        return spark.read.schema(schemas[name]).parquet(paths[name])

    def split(name: str, checked: DataFrame, reason) -> None:
        add(name, checked.withColumn("reason", reason).select(*t.table(name).columns, "reason", F.col("reason").isNotNull().alias("quarantined")))

    for name, key in DIMENSIONS.items():
        add(name, dimension_survivors(t.table(name), key))
    stores, products = (dimension(t, n, _known(stored(n), DIMENSIONS[n], f"_{n}")) for n in ("stores", "products"))
    sales = left_join_spreading_nulls(left_join_spreading_nulls(current_sales(t), stores, "store_id"), products, "product_id")
    split("sale_records", sales, F.when(F.col("sale_date").isNull(), "missing_date").when(F.col("_stores").isNull(), "unknown_store")
          .when(F.col("_products").isNull(), "unknown_product").when(F.coalesce("quantity", F.lit(0)) < 1, "bad_quantity"))
    clean_sales = _known(stored("sale_records").where("NOT quarantined"), "sale_id", "_sale")
    claims = left_join_spreading_nulls(current_claims(t), clean_sales, "sale_id")
    split("warranty_claims", claims, F.when(F.col("claim_date").isNull(), "missing_date").when(F.col("_sale").isNull(), "unknown_sale")
          .when(~F.coalesce(F.col("repair_status").isin(*VALID_STATUSES), F.lit(False)), "bad_status"))

    for name in paths:
        publish(spark, paths[name], schemas[name], f"storelens.clean_{name}")
    counts = []
    for name in (*DIMENSIONS, "sale_records", "warranty_claims"):
        bad = F.lit(False) if name in DIMENSIONS else F.col("quarantined")
        written = stored(name).agg(F.count_if(bad).alias("quarantined"), F.count_if(~bad).alias("written"))
        counts.append(t.table(name).agg(F.count("*").alias("rows_read")).crossJoin(written).select(
            F.lit(name).alias("table_name"), "rows_read", (F.col("rows_read") - F.col("quarantined") - F.col("written")).alias("superseded"),
            "quarantined", "written"))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


BUILD_CLEAN_WAREHOUSE_SQL = "WITH " + CURRENT_ROWS + """,
s AS (SELECT * FROM cs WHERE sale_date IS NOT NULL AND store_id IN (SELECT store_id FROM st)
  AND product_id IN (SELECT product_id FROM pr) AND quantity >= 1),
c AS (SELECT * FROM cc WHERE claim_date IS NOT NULL AND sale_id IN (SELECT sale_id FROM s)
  AND repair_status IN ('Paid Repaired', 'Warranty Void', 'Replaced', 'Pending')),
n AS (SELECT 'categories' AS t, (SELECT count(*) FROM categories) AS r, (SELECT count(*) FROM ca) AS k, (SELECT count(*) FROM ca) AS w
  UNION ALL SELECT 'stores', (SELECT count(*) FROM stores), (SELECT count(*) FROM st), (SELECT count(*) FROM st)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM pr), (SELECT count(*) FROM pr)
  UNION ALL SELECT 'sale_records', (SELECT count(*) FROM sale_records), (SELECT count(*) FROM cs), (SELECT count(*) FROM s)
  UNION ALL SELECT 'warranty_claims', (SELECT count(*) FROM warranty_claims), (SELECT count(*) FROM cc), (SELECT count(*) FROM c))
SELECT t AS table_name, r AS rows_read, r - k AS superseded, k - w AS quarantined, w AS written FROM n
"""

LEVELS = ("country", "category_id", "sale_year", "sale_month")


def build_sales_cube(spark: SparkSession, source: "str | RetailTables", output: str | None = None) -> DataFrame:
    """Write sales, units, revenue and claims by country, category, year and month, with every subtotal.

    ``grouped_by`` names the columns a row is grouped by, so a NULL in one of
    them is a value and a NULL in any other means "all".  Each run replaces
    the table ``storelens.build_sales_cube``.
    """
    t = retail_tables(spark, source)
    claims = (current_claims(t).where("sale_id IS NOT NULL").groupBy("sale_id")
              .agg(F.count("*").alias("claims"), F.count_if(F.col("repair_status") == "Warranty Void").alias("void_claims")))
    sums = ("sale_count", "units", "claims", "void_claims")
    sold = (current_sales(t).join(claims, "sale_id", "left")
            .groupBy("store_id", "product_id", F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month"))
            .agg(F.count("*").alias("sale_count"), F.sum("quantity").alias("units"),
                 *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("claims", "void_claims"))))
    stores = dimension(t, "stores", dimension_survivors(t.stores, "store_id").select("store_id", "country"))
    finest = (sold.join(current_products(t, "category_id", "price"), "product_id", "left").join(stores, "store_id", "left")
              .groupBy(*LEVELS).agg(*(F.sum(c).alias(c) for c in sums), F.sum(F.col("units") * F.col("price")).alias("revenue")))
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in LEVELS))
    cube = (finest.cube(*LEVELS).agg(named.alias("grouped_by"), *(F.sum(c).alias(c) for c in sums), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
            .select("grouped_by", *LEVELS, "sale_count", "units", "revenue", "claims", "void_claims"))
    return replace_table(cube, output_path(spark, "build_sales_cube", output), "storelens.build_sales_cube")


BUILD_SALES_CUBE_SQL = "WITH " + CURRENT_ROWS + """,
k AS (SELECT sale_id, count(*) AS n, count(*) FILTER (WHERE repair_status = 'Warranty Void') AS v FROM cc GROUP BY ALL),
b AS (SELECT country, category_id, CAST(year(sale_date) AS INTEGER) AS sale_year, CAST(month(sale_date) AS INTEGER) AS sale_month,
    quantity, quantity * price AS r, coalesce(n, 0) AS n, coalesce(v, 0) AS v
  FROM cs LEFT JOIN st ON cs.store_id = st.store_id LEFT JOIN pr ON cs.product_id = pr.product_id LEFT JOIN k ON cs.sale_id = k.sale_id)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(category_id) = 0 THEN 'category_id' END,
    CASE WHEN grouping(sale_year) = 0 THEN 'sale_year' END, CASE WHEN grouping(sale_month) = 0 THEN 'sale_month' END) AS grouped_by,
  country, category_id, sale_year, sale_month, count(*) AS sale_count, CAST(sum(quantity) AS BIGINT) AS units, sum(r) AS revenue,
  CAST(sum(n) AS BIGINT) AS claims, CAST(sum(v) AS BIGINT) AS void_claims
FROM b GROUP BY CUBE (country, category_id, sale_year, sale_month)
"""

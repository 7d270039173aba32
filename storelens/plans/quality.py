"""Data quality: loading, cleaning dimensions, profiles, integrity and quarantines.

The raw tables arrive uncleaned: exact copies, second versions of dimension
ids, NULLs, unknown references and misspelt statuses.  These jobs measure
that and produce cleaned tables without ever altering a value: a row is
kept, dropped or routed, never edited.

Each profile scans a table once with a single aggregation of many
conditional counts, then turns the one-row result into rows with ``stack``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import rounded_ratio
from storelens.operators import dealt_by_sale, dimension, dimension_survivors, hashed_claims, left_join_spreading_nulls
from storelens.sources import (
    KEY_COLUMNS,
    SCHEMAS,
    TABLE_NAMES,
    RetailTables,
    register_database,
    retail_tables,
)
from storelens.sources.storage import output_path, replace_table

# Columns whose value must be present, as (table, column), in report order.
REQUIRED_COLUMNS = (
    ("categories", "category_id"),
    ("stores", "store_id"),
    ("products", "product_id"), ("products", "category_id"), ("products", "launch_date"),
    ("products", "price"),
    ("sale_records", "sale_id"), ("sale_records", "sale_date"), ("sale_records", "store_id"),
    ("sale_records", "product_id"), ("sale_records", "quantity"),
    ("warranty_claims", "claim_id"), ("warranty_claims", "claim_date"),
    ("warranty_claims", "sale_id"),
)

# The statuses a claim may carry, exactly as spelt.
VALID_STATUSES = ("Paid Repaired", "Warranty Void", "Replaced", "Pending")

# Foreign keys checked by the integrity report: (child, column, parent, column).
REFERENCES = (
    ("sale_records", "store_id", "stores", "store_id"),
    ("sale_records", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("warranty_claims", "sale_id", "sale_records", "sale_id"),
)

# Unicode White_Space: the ASCII controls, NEL and the separator categories.
_BLANK = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]*$"


def _rows_from_counts(counts: DataFrame, table: str, names: Sequence[str],
                      value_columns: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Turn one aggregated row into one row per column with ``stack``."""
    args = ", ".join(
        f"'{n}', " + ", ".join(f"`{n}__{v}`" for v in value_columns) for n in names)
    expr = f"stack({len(names)}, {args}) AS (column_name, {', '.join(labels)})"
    return counts.select(F.lit(table).alias("table_name"), F.expr(expr))


def load_retail_tables(spark: SparkSession, source: "str | RetailTables",
                       database: str = "retail") -> DataFrame:
    """Read the five tables under their declared schemas and report rows and distinct keys.

    A directory source is first exposed as views of one catalog database,
    which fails on a missing column or an incompatible type.
    """
    if isinstance(source, RetailTables):
        t = source
    else:
        register_database(spark, str(source), database)
        t = RetailTables(spark, database=database)
    parts = [t.table(name).agg(F.count(F.lit(1)).alias("row_count"),
                               F.count_distinct(KEY_COLUMNS[name]).alias("distinct_keys"))
             .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys")
             for name in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOAD_RETAIL_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, "
    f"count(DISTINCT {KEY_COLUMNS[n]}) AS distinct_keys FROM {n}"
    for n in TABLE_NAMES)


def _dedupe(spark: SparkSession, source, name: str, job: str, output: str | None) -> DataFrame:
    t = retail_tables(spark, source)
    return replace_table(t.table(name).distinct(), output_path(spark, job, output), f"storelens.{job}")


def dedupe_categories(spark: SparkSession, source: "str | RetailTables",
                      output: str | None = None) -> DataFrame:
    """Write categories with one copy of each distinct row, replacing any earlier version.

    Rows equal in every column (NULL equal to NULL) collapse; values are not
    trimmed or case-folded, so near copies stay.
    """
    return _dedupe(spark, source, "categories", "dedupe_categories", output)


def dedupe_stores(spark: SparkSession, source: "str | RetailTables",
                  output: str | None = None) -> DataFrame:
    """Write stores with one copy of each distinct row, replacing any earlier version."""
    return _dedupe(spark, source, "stores", "dedupe_stores", output)


def dedupe_products(spark: SparkSession, source: "str | RetailTables",
                    output: str | None = None) -> DataFrame:
    """Write products with one copy of each distinct row, replacing any earlier version."""
    return _dedupe(spark, source, "products", "dedupe_products", output)


DEDUPE_CATEGORIES_SQL = "SELECT DISTINCT * FROM categories"
DEDUPE_STORES_SQL = "SELECT DISTINCT * FROM stores"
DEDUPE_PRODUCTS_SQL = "SELECT DISTINCT * FROM products"


def dedupe_stores_by_key(spark: SparkSession, source: "str | RetailTables",
                         output: str | None = None) -> DataFrame:
    """Write one stores row per store_id: the smallest on (store_name, country), NULL last."""
    t = retail_tables(spark, source)
    return replace_table(dimension_survivors(t.stores, "store_id"),
                         output_path(spark, "dedupe_stores_by_key", output), "storelens.dedupe_stores_by_key")


def dedupe_products_by_key(spark: SparkSession, source: "str | RetailTables",
                           output: str | None = None) -> DataFrame:
    """Write one products row per product_id: the smallest on its other columns, NULL last."""
    t = retail_tables(spark, source)
    return replace_table(dimension_survivors(t.products, "product_id"),
                         output_path(spark, "dedupe_products_by_key", output), "storelens.dedupe_products_by_key")


DEDUPE_STORES_BY_KEY_SQL = """
SELECT store_id, store_name, country FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id
    ORDER BY store_name ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM stores) WHERE rn = 1
"""

DEDUPE_PRODUCTS_BY_KEY_SQL = """
SELECT product_id, product_name, category_id, launch_date, price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
    ORDER BY product_name ASC NULLS LAST, category_id ASC NULLS LAST,
             launch_date ASC NULLS LAST, price ASC NULLS LAST) AS rn
  FROM products) WHERE rn = 1
"""


def missing_value_check(spark: SparkSession, source: "str | RetailTables",
                        required: Sequence[tuple[str, str]] = REQUIRED_COLUMNS) -> DataFrame:
    """Missing values per required column, and whether the column passes.

    A value is missing when it is NULL or, for text, empty or only white
    space (Unicode white space included).  Rows follow ``required``.
    """
    t = retail_tables(spark, source)
    order = {pair: i for i, pair in enumerate(required)}
    parts = []
    for name in TABLE_NAMES:
        cols = [c for (tb, c) in required if tb == name]
        if not cols:
            continue
        types = {f.name: f.dataType for f in SCHEMAS[name].fields}
        aggs = []
        for c in cols:
            missing = F.col(c).isNull()
            if isinstance(types[c], T.StringType):
                missing = missing | F.col(c).rlike(_BLANK)
            aggs.append(F.count_if(missing).alias(f"{c}__missing"))
        counts = t.table(name).agg(*aggs)
        parts.append(_rows_from_counts(counts, name, cols, ["missing"], ["missing_count"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ordinal = F.create_map(*[x for (tb, c), i in order.items()
                             for x in (F.lit(f"{tb}.{c}"), F.lit(i))])
    return (out.withColumn("_order", ordinal[F.concat_ws(".", "table_name", "column_name")])
            .orderBy("_order")
            .select("table_name", "column_name", "missing_count",
                    (F.col("missing_count") == 0).alias("passed")))


def _blank_sql(col: str, is_text: bool) -> str:
    test = f"{col} IS NULL"
    if is_text:
        test += f" OR regexp_matches({col}, '{_BLANK}')"
    return test


def _is_text(table: str, column: str) -> bool:
    return isinstance(SCHEMAS[table][column].dataType, T.StringType)


MISSING_VALUE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {_blank_sql(c, _is_text(tb, c))}) AS missing_count, "
    f"count(*) FILTER (WHERE {_blank_sql(c, _is_text(tb, c))}) = 0 AS passed FROM {tb}"
    for tb, c in REQUIRED_COLUMNS)


def null_profile(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """NULL count and percentage (2 decimals) of every column of every table.

    Empty strings are not NULL; the percentage is NULL for an empty table.
    """
    t = retail_tables(spark, source)
    parts = []
    for name in TABLE_NAMES:
        cols = SCHEMAS[name].fieldNames()
        counts = t.table(name).agg(
            *[F.count(F.lit(1)).alias(f"{c}__rows") for c in cols],
            *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in cols])
        parts.append(_rows_from_counts(counts, name, cols, ["rows", "nulls"],
                                       ["row_count", "null_count"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_percentage", rounded_ratio("null_count", "row_count", 2))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN CAST((count(*) FILTER (WHERE {c} IS NULL) * 20000 + count(*)) "
    f"// (2 * count(*)) AS DOUBLE) / 100 END AS null_percentage FROM {n}"
    for n in TABLE_NAMES for c in SCHEMAS[n].fieldNames())


def referential_integrity_report(spark: SparkSession,
                                 source: "str | RetailTables") -> DataFrame:
    """Per foreign key: child rows, rows with a NULL key and rows whose key has no parent."""
    t = retail_tables(spark, source)
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        counts = t.table(child).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        # Of the parents, only those that occur as keys are gathered.
        used = hashed_claims(t, counts.select("key")) if child == "warranty_claims" else counts.select("key")
        known = (t.table(parent).select(F.col(parent_column).alias("key")).join(used, "key", "left_semi").distinct()
                 .withColumn("known", F.lit(True)))
        rows_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
        parts.append(counts.join(known, "key", "left").agg(
            rows_if(F.lit(True)).alias("child_rows"), rows_if(F.col("key").isNull()).alias("null_keys"),
            rows_if(F.col("key").isNotNull() & F.col("known").isNull()).alias("orphan_rows"))
            .select(F.lit(f"{child}.{column} -> {parent}.{parent_column}").alias("reference"), "*"))
    return reduce(DataFrame.unionByName, parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{cc} -> {p}.{pc}' AS reference, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE {cc} IS NULL) AS null_keys, "
    f"count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} "
    f"WHERE {pc} IS NOT NULL)) AS orphan_rows FROM {c}"
    for c, cc, p, pc in REFERENCES)


def duplicate_key_report(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Per table: rows, distinct keys, keys held by several rows and exact copies."""
    t = retail_tables(spark, source)
    parts = []
    for name in TABLE_NAMES:
        df = t.table(name)
        key = KEY_COLUMNS[name]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        keys = per_key.agg(F.sum("n").cast("bigint").alias("row_count"),
                           F.count(key).alias("distinct_keys"),
                           F.count_if(F.col("n") > 1).alias("repeated_keys"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(keys.crossJoin(distinct_rows).select(
            F.lit(name).alias("table_name"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"), "distinct_keys",
            "repeated_keys",
            (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("exact_copies")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS row_count, "
    f"(SELECT count(DISTINCT {KEY_COLUMNS[n]}) FROM {n}) AS distinct_keys, "
    f"(SELECT count(*) FROM (SELECT {KEY_COLUMNS[n]} FROM {n} WHERE {KEY_COLUMNS[n]} IS NOT NULL "
    f"GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) "
    f"AS exact_copies"
    for n in TABLE_NAMES)


def conflicting_dimension_keys(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Dimension ids stored with two or more differing versions, and how many."""
    t = retail_tables(spark, source)
    parts = []
    for name in ("stores", "products", "categories"):
        key = KEY_COLUMNS[name]
        parts.append(t.table(name).distinct().groupBy(key)
                     .agg(F.count(F.lit(1)).alias("versions"))
                     .where(F.col("versions") >= 2)
                     .select(F.lit(name).alias("table_name"),
                             F.col(key).cast("string").alias("key_value"), "versions"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


CONFLICTING_DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST({KEY_COLUMNS[n]} AS VARCHAR) AS key_value, "
    f"count(*) AS versions FROM (SELECT DISTINCT * FROM {n}) GROUP BY {KEY_COLUMNS[n]} "
    f"HAVING count(*) >= 2"
    for n in ("stores", "products", "categories"))


def sales_before_launch(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Products with sales dated before launch: how many, the earliest, and how many days early."""
    t = retail_tables(spark, source)
    products = dimension(t, "products", t.products.select("product_id", "product_name",
                                                          "launch_date"))
    daily = (t.sale_records.where(F.col("sale_date").isNotNull()
                                  & F.col("product_id").isNotNull())
             .groupBy("product_id", "sale_date").agg(F.count(F.lit(1)).alias("n")))
    return (daily.join(products, "product_id")
            .where(F.col("sale_date") < F.col("launch_date"))
            .groupBy("product_id", "product_name", "launch_date")
            .agg(F.sum("n").alias("early_sales"), F.min("sale_date").alias("earliest_sale_date"))
            .withColumn("max_days_early", F.datediff("launch_date", "earliest_sale_date")))


SALES_BEFORE_LAUNCH_SQL = """
SELECT p.product_id, p.product_name, p.launch_date, count(*) AS early_sales,
       min(s.sale_date) AS earliest_sale_date,
       CAST(date_diff('day', min(s.sale_date), p.launch_date) AS INTEGER) AS max_days_early
FROM sale_records s JOIN products p ON s.product_id = p.product_id
WHERE s.sale_date < p.launch_date
GROUP BY p.product_id, p.product_name, p.launch_date
"""


def late_arrival_profile(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Sale rows and units per whole number of days between sale and warehouse arrival."""
    t = retail_tables(spark, source)
    days = F.datediff(F.to_date("loaded_at"), F.col("sale_date"))
    return (t.sale_records.where(F.col("sale_date").isNotNull())
            .groupBy(days.alias("days_late"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("units")))


LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_diff('day', sale_date, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late,
       count(*) AS rows, CAST(sum(quantity) AS BIGINT) AS units
FROM sale_records WHERE sale_date IS NOT NULL GROUP BY 1
"""


def _split_and_write(df: DataFrame, reason, spark: SparkSession, job: str,
                     output: str | None) -> DataFrame:
    """Write all rows once, failing ones with their reason and ``quarantined`` true, as the table ``storelens.<job>``."""
    routed = df.withColumn("reason", reason).drop("_reason").withColumn("quarantined", F.col("reason").isNotNull())
    return replace_table(routed, output_path(spark, job, output), f"storelens.{job}").where("quarantined")


def _sale_reason():
    return (F.when(F.col("sale_date").isNull(), "missing_date")
            .when(~F.coalesce(F.col("_store_known"), F.lit(False)), "unknown_store")
            .when(~F.coalesce(F.col("_product_known"), F.lit(False)), "unknown_product")
            .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity"))


def quarantine_invalid_sales(spark: SparkSession, source: "str | RetailTables",
                             output: str | None = None) -> DataFrame:
    """Route sale rows to a clean table or a quarantine with the first rule they fail.

    Rules in order: missing_date, unknown_store, unknown_product,
    bad_quantity (NULL or below 1).  Returns the quarantined rows.
    """
    t = retail_tables(spark, source)
    stores = dimension(t, "stores", t.stores.select("store_id").distinct()
                       .withColumn("_store_known", F.lit(True)))
    products = dimension(t, "products", t.products.select("product_id").distinct()
                         .withColumn("_product_known", F.lit(True)))
    cols = t.sale_records.columns
    flagged = (t.sale_records.join(stores, "store_id", "left")
               .join(products, "product_id", "left"))
    checked = flagged.select(*cols, _sale_reason().alias("_reason"))
    return (_split_and_write(checked, F.col("_reason"), spark, "quarantine_invalid_sales",
                             output)
            .select(*cols, "reason"))


QUARANTINE_INVALID_SALES_SQL = """
SELECT s.*, CASE
    WHEN s.sale_date IS NULL THEN 'missing_date'
    WHEN s.store_id IS NULL OR s.store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown_store'
    WHEN s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM products)
      THEN 'unknown_product'
    WHEN s.quantity IS NULL OR s.quantity < 1 THEN 'bad_quantity' END AS reason
FROM sale_records s
WHERE s.sale_date IS NULL OR s.store_id IS NULL OR s.store_id NOT IN (SELECT store_id FROM stores)
   OR s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM products)
   OR s.quantity IS NULL OR s.quantity < 1
"""


def _checked_claims(t: RetailTables) -> DataFrame:
    """Every claim row with the first rule it fails as ``_reason``; only the claimed sales are gathered for that."""
    claimed = hashed_claims(t, dealt_by_sale(t, t.warranty_claims.select("sale_id").where(F.col("sale_id").isNotNull())).distinct())
    known_sales = (dealt_by_sale(t, t.sale_records.select("sale_id")).join(claimed, "sale_id", "left_semi").distinct()
                   .withColumn("_sale_known", F.lit(True)))
    flagged = left_join_spreading_nulls(t.warranty_claims, known_sales, "sale_id")
    reason = (F.when(F.col("claim_date").isNull(), "missing_date")
              .when(~F.coalesce(F.col("_sale_known"), F.lit(False)), "unknown_sale")
              .when(~F.coalesce(F.col("repair_status").isin(*VALID_STATUSES), F.lit(False)),
                    "bad_status"))
    return flagged.select(*t.warranty_claims.columns, reason.alias("_reason"))


def quarantine_invalid_claims(spark: SparkSession, source: "str | RetailTables",
                              output: str | None = None) -> DataFrame:
    """Route claim rows to a clean table or a quarantine with the first rule they fail.

    Rules in order: missing_date, unknown_sale (NULL or absent from sales),
    bad_status (not exactly one of the four statuses).  Returns the
    quarantined rows.
    """
    t = retail_tables(spark, source)
    return (_split_and_write(_checked_claims(t), F.col("_reason"), spark, "quarantine_invalid_claims",
                             output)
            .select(*t.warranty_claims.columns, "reason"))


QUARANTINE_INVALID_CLAIMS_SQL = """
SELECT w.*, CASE
    WHEN w.claim_date IS NULL THEN 'missing_date'
    WHEN w.sale_id IS NULL OR w.sale_id NOT IN (SELECT sale_id FROM sale_records) THEN 'unknown_sale'
    WHEN w.repair_status IS NULL
      OR w.repair_status NOT IN ('Paid Repaired', 'Warranty Void', 'Replaced', 'Pending')
      THEN 'bad_status' END AS reason
FROM warranty_claims w
WHERE w.claim_date IS NULL OR w.sale_id IS NULL
   OR w.sale_id NOT IN (SELECT sale_id FROM sale_records)
   OR w.repair_status IS NULL
   OR w.repair_status NOT IN ('Paid Repaired', 'Warranty Void', 'Replaced', 'Pending')
"""

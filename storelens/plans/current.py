"""Current rows: one per sale, claim, store and product, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storelens.operators import dimension, dimension_survivors, latest_per_key
from storelens.sources import RetailTables

SALE_TIES = ("sale_date", "store_id", "product_id", "quantity")
CLAIM_TIES = ("repair_status", "claim_date", "sale_id")


def current_sales(t: RetailTables) -> DataFrame:
    """The latest loaded version of every sale."""
    return latest_per_key(t.sale_records, "sale_id", "loaded_at", SALE_TIES)


def current_claims(t: RetailTables) -> DataFrame:
    """The latest loaded version of every claim."""
    return latest_per_key(t.warranty_claims, "claim_id", "loaded_at", CLAIM_TIES)


def current_products(t: RetailTables, *columns: str) -> DataFrame:
    """``product_id`` and ``columns`` of one row per product, broadcast if proven small."""
    return dimension(t, "products", dimension_survivors(t.products, "product_id").select("product_id", *columns))


CURRENT_ROWS = """
cs AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY sale_id
  ORDER BY loaded_at DESC, sale_date NULLS LAST, store_id NULLS LAST, product_id NULLS LAST,
           quantity NULLS LAST) AS rn FROM sale_records) WHERE rn = 1),
cc AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY claim_id
  ORDER BY loaded_at DESC, repair_status NULLS LAST, claim_date NULLS LAST, sale_id NULLS LAST) AS rn
  FROM warranty_claims) WHERE rn = 1),
st AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY store_id
  ORDER BY store_name NULLS LAST, country NULLS LAST) AS rn FROM stores) WHERE rn = 1),
pr AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY product_id
  ORDER BY product_name NULLS LAST, category_id NULLS LAST, launch_date NULLS LAST,
           price NULLS LAST) AS rn FROM products) WHERE rn = 1),
ca AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY category_id
  ORDER BY category_name NULLS LAST) AS rn FROM categories) WHERE rn = 1)
"""

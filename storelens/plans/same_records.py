"""Stores and products that were entered more than once, found by their names.

Comparing all names with each other would take the square of their number.  A
name within two edits of another keeps one of its three thirds whole, shifted
by two letters at most.  So every name is listed by its thirds and looked up by
all pieces that could be such a third: one equality join, then the names are
compared.  Records with one name count as one while names are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import comparable
from storelens.operators import dimension_survivors
from storelens.operators.components import components
from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import ensure_checkpoint_dir

EDITS = 2


def _third(length: Column, number: Column) -> Column:
    """Where the third of that number starts in a name of ``length`` letters, from 0."""
    return F.floor(length * number / 3).cast("int")


def similar_names(names: DataFrame, *same: str) -> DataFrame:
    """Pairs ``a``, ``b`` of different ``id`` whose ``name`` differs in one or two letters, less than a quarter of the longer.

    Names must agree in their digits, in order, and in the columns ``same``.
    Each pair comes once.
    """
    known = names.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")).withColumn("size", F.length("name"))
    thirds = F.array(*map(F.lit, range(3)))
    listed = known.select(*same, "digits", F.col("id").alias("a"), F.col("name").alias("a_name"), F.col("size").alias("length"), F.explode(thirds).alias("third"))
    listed = listed.withColumn("piece", F.substring("a_name", _third(F.col("length"), F.col("third")) + 1,
                                                    _third(F.col("length"), F.col("third") + 1) - _third(F.col("length"), F.col("third"))))
    shifts = F.array(*map(F.lit, range(-EDITS, EDITS + 1)))
    looked_up = (known.select(*same, "digits", F.col("id").alias("b"), F.col("name").alias("b_name"), "size",
                              F.explode(F.sequence(F.greatest(F.col("size") - EDITS, F.lit(1)), "size")).alias("length"))
                 .withColumn("third", F.explode(thirds)).withColumn("shift", F.explode(shifts))
                 .withColumn("start", _third(F.col("length"), F.col("third")) + F.col("shift"))
                 .withColumn("piece", F.substring("b_name", F.col("start") + 1, _third(F.col("length"), F.col("third") + 1) - _third(F.col("length"), F.col("third"))))
                 .where("start >= 0").drop("start", "shift", "size"))
    edits = F.levenshtein("a_name", "b_name", EDITS)
    return (listed.join(looked_up, [*same, "digits", "length", "third", "piece"])
            .where((F.col("a") != F.col("b")) & edits.between(1, EDITS) & (4 * edits < F.greatest(F.length("a_name"), F.length("b_name"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def likely_same_records(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Stores and products that look like one, with ``group_id``, the least id of each group of two or more.

    Each id counts once, by the row that the keyed clean-up keeps.  Names are
    compared in lower case and with single blanks.  Stores must be in the same
    country, products in the same category with the same launch date; NULL
    matches nothing.  A group holds everything linked directly or over others.
    """
    t = retail_tables(spark, source)
    ensure_checkpoint_dir(spark)
    stores = dimension_survivors(t.stores, "store_id").select(
        F.lit("stores").alias("table_name"), F.col("store_id").alias("record_id"), F.col("store_name").alias("stored_name"),
        comparable("country").alias("kind"), F.lit("").alias("since"))
    products = dimension_survivors(t.products, "product_id").select(
        F.lit("products").alias("table_name"), F.col("product_id").alias("record_id"), F.col("product_name").alias("stored_name"),
        F.col("category_id").alias("kind"), F.col("launch_date").cast("string").alias("since"))
    same = ["table_name", "kind", "since"]
    records = (stores.unionByName(products).withColumn("name", comparable("stored_name"))
               .where("name <> '' and kind is not null and since is not null and record_id is not null"))
    # Records that share a name are linked by it; their least id stands for them.
    names = (records.groupBy(*same, "name").agg(F.min("record_id").alias("first"), F.count("*").alias("records"))
             .withColumn("id", F.struct("table_name", "first"))).checkpoint()
    roots = components(similar_names(names, *same)).select(F.col("node").alias("id"), "root")
    grouped = names.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    several = grouped.groupBy("root").agg(F.sum("records").alias("members")).where("members > 1").drop("members")
    found = grouped.join(several, "root").select(*same, "name", F.col("root.first").alias("group_id"))
    return records.join(found, [*same, "name"]).select("table_name", "record_id", F.col("stored_name").alias("name"), "group_id")

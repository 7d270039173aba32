"""One spelling for every country, name and status, so that reports stop splitting them by case and blanks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import WHITE_SPACE, single_blanks
from storelens.operators import BROADCAST_ROW_LIMIT
from storelens.sources import RetailTables, retail_tables
from storelens.sources.storage import add_version, ensure_checkpoint_dir, output_path, publish

#: Text columns that are corrected, by table.
SPELT = {"categories": ("category_name",), "stores": ("store_name", "country"), "products": ("product_name",), "warranty_claims": ("repair_status",)}


def standardize_spellings(spark: SparkSession, source: "str | RetailTables", output: str | None = None) -> DataFrame:
    """Write the tables with one spelling per label; return what each stored value became and how many rows have it.

    Values that are equal in lower case and with single blanks are one label.
    It gets the spelling, with single blanks, that most rows have, the first in
    code-point order among equals.  NULL stays NULL and no row is lost.  The
    corrected tables replace ``storelens.standard_<table>`` when all are complete.
    """
    t = retail_tables(spark, source)
    ensure_checkpoint_dir(spark)
    stored = reduce(DataFrame.unionByName, (
        t.table(name).where(F.col(c).isNotNull()).groupBy(F.col(c).alias("stored_value")).agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "stored_value", "row_count") for name, columns in SPELT.items() for c in columns))
    column = ["table_name", "column_name"]
    cleaned = stored.withColumn("clean", single_blanks("stored_value")).withColumn("label", F.lower("clean"))
    spellings = cleaned.groupBy(*column, "label", "clean").agg(F.sum("row_count").alias("rows"))
    standard = spellings.groupBy(*column, "label").agg(F.min_by("clean", F.struct(-F.col("rows"), F.col("clean"))).alias("standard_value"))
    found = (cleaned.join(standard, [*column, "label"])
             .select(*column, "stored_value", "standard_value", "row_count")).checkpoint()
    folder, written = output_path(spark, "standardize_spellings", output), {}
    for name, columns in SPELT.items():
        rows = t.table(name)
        for c in columns:
            changed = found.where((F.col("table_name") == name) & (F.col("column_name") == c) & ~F.col("stored_value").eqNullSafe(F.col("standard_value"))).select(
                F.col("stored_value").alias(c), "standard_value")
            small = changed.count() <= BROADCAST_ROW_LIMIT
            rows = (rows.join(F.broadcast(changed) if small else changed, c, "left")
                    .withColumn(c, F.coalesce("standard_value", c)).select(*t.table(name).columns))
        written[name] = add_version(rows, f"{folder}/{name}")
    for name, path in written.items():
        publish(spark, path, t.table(name).schema, f"storelens.standard_{name}")
    return found


STANDARDIZE_SPELLINGS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS t, '{c}' AS c, {c} AS v FROM {name}" for name, columns in SPELT.items() for c in columns) + f"""),
n AS (SELECT t, c, v, count(*) AS n, regexp_replace(regexp_replace(v, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), '{WHITE_SPACE}+', ' ', 'g') AS k
  FROM v WHERE v IS NOT NULL GROUP BY ALL),
s AS (SELECT t, c, k, sum(n) AS n FROM n GROUP BY ALL),
b AS (SELECT t, c, k, lower(k) AS l FROM s QUALIFY row_number() OVER (PARTITION BY t, c, lower(k) ORDER BY n DESC, k) = 1)
SELECT n.t AS table_name, n.c AS column_name, n.v AS stored_value, b.k AS standard_value, n.n AS row_count
FROM n JOIN b ON n.t = b.t AND n.c = b.c AND lower(n.k) = b.l
"""

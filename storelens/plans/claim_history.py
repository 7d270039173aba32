"""Every version of each claim with the time it was valid.

All versions are kept, also those that change nothing: an older version that
arrives late can part two equal ones, which then both count.  Claim numbers
grow with time, so the table is kept in ranges of them, and a load rewrites only
the ranges it has claims of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators import first_per_key
from storelens.sources import SCHEMAS, RetailTables, retail_tables
from storelens.sources.storage import output_path, read_published, replace_table

from .current import CLAIM_TIES

#: Claim numbers in one range.
RANGE = 1_000_000
_VALUES = ("claim_date", "sale_id", "repair_status")
_STORED = T.StructType([*SCHEMAS["warranty_claims"].fields, T.StructField("version", T.IntegerType()),
                        T.StructField("valid_to", T.TimestampNTZType()), T.StructField("id_range", T.LongType())])


def _with_validity(versions: DataFrame) -> DataFrame:
    """Number the versions that differ from the one before and end each where the next begins; others get no number."""
    claim = Window.partitionBy("id_range", "claim_id")
    values = F.struct(*_VALUES)
    changed = versions.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(claim.orderBy("loaded_at"))))
    counted = Window.partitionBy("id_range", "claim_id", "changed").orderBy("loaded_at")
    return changed.select(*SCHEMAS["warranty_claims"].fieldNames(), F.when(F.col("changed"), F.row_number().over(counted)).alias("version"),
                          F.when(F.col("changed"), F.lead("loaded_at").over(counted)).alias("valid_to"), "id_range")


def build_claim_status_history(spark: SparkSession, source: "str | RetailTables", output: str | None = None) -> DataFrame:
    """Add the claim rows to the history in ``output`` and return it: each version with ``valid_from`` and ``valid_to``.

    Rows of one claim and load time count once, the smallest on
    (repair_status, claim_date, sale_id), NULL last.  A version equal to the
    one before it is left out.  Loads may come in any order, split in any way
    and more than once; the history is the same.  ``storelens.claim_versions``
    shows all versions to SQL users, those left out without a number.
    """
    t = retail_tables(spark, source)
    folder = output_path(spark, "build_claim_status_history", output)
    load = t.warranty_claims.withColumn("id_range", F.floor(F.col("claim_id") / RANGE))
    known = read_published(spark, folder, _STORED, "id_range")
    touched = F.broadcast(load.select("id_range").distinct())  # one row per million claim numbers
    versions = known.join(touched, "id_range", "left_semi").select(*load.columns).unionByName(load)
    one = first_per_key(versions, ["id_range", "claim_id", "loaded_at"], CLAIM_TIES)
    rows = _with_validity(one).select(*_STORED.fieldNames())
    table = replace_table(rows.hint("rebalance", "id_range"), folder, "storelens.claim_versions", "id_range")
    return table.where("version is not null").select("claim_id", "version", *_VALUES, F.col("loaded_at").alias("valid_from"), "valid_to")


BUILD_CLAIM_STATUS_HISTORY_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id, loaded_at
    ORDER BY repair_status NULLS LAST, claim_date NULLS LAST, sale_id NULLS LAST) AS rn FROM warranty_claims) WHERE rn = 1),
w AS (SELECT *, lag(loaded_at) OVER c AS earlier, lag(repair_status) OVER c AS s, lag(claim_date) OVER c AS d, lag(sale_id) OVER c AS i
  FROM v WINDOW c AS (PARTITION BY claim_id ORDER BY loaded_at))
SELECT claim_id, CAST(row_number() OVER c AS INTEGER) AS version, claim_date, sale_id, repair_status, loaded_at AS valid_from, lead(loaded_at) OVER c AS valid_to
FROM w WHERE earlier IS NULL OR repair_status IS DISTINCT FROM s OR claim_date IS DISTINCT FROM d OR sale_id IS DISTINCT FROM i
WINDOW c AS (PARTITION BY claim_id ORDER BY loaded_at)
"""

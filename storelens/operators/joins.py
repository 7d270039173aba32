"""Joins of facts with dimensions and with each other.

Dimensions (stores, categories, products) grow with the business, not with
the load volume, but nothing guarantees that.  A dimension is broadcast only
after an exact row count of the stored table proves it small; beyond the
limit the join is left to a shuffle join, which adaptive execution can still
convert or split when a key is skewed.

The two facts (sales and claims) both grow with the load volume and are
never broadcast.  Where a report only needs claim counts, the claims are
first reduced to one row per ``sale_id`` so that the fact-to-fact join moves
one small row per claimed sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.sources.tables import RetailTables

# A projected dimension row is a few dozen bytes, so this keeps a broadcast
# well under 32 MB per executor.
BROADCAST_ROW_LIMIT = 250_000


def dimension(t: RetailTables, name: str, df: DataFrame | None = None,
              limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` (a projection or reduction of dimension ``name``) marked for broadcast
    when the stored table has at most ``limit`` rows."""
    df = t.table(name) if df is None else df
    return F.broadcast(df) if t.row_count(name) <= limit else df


def claims_per_sale(claims: DataFrame, **counts) -> DataFrame:
    """Claim rows reduced to one row per non-NULL ``sale_id``.

    ``claims`` always counts the rows; keyword arguments add further
    ``name=Column`` aggregates.  The reduction runs partially before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("claims")]
    aggs += [c.alias(n) for n, c in counts.items()]
    return claims.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(*aggs)


def hashed_claims(t: RetailTables, df: DataFrame) -> DataFrame:
    """``df``, made of the claims, marked as the side of a join with the sales that is held in memory.

    Each task then holds its share of the claims, and the many more sales pass by
    unsorted.  Few claims are left unmarked, so that they can be broadcast.
    """
    return df.hint("shuffle_hash") if t.row_count("warranty_claims") > BROADCAST_ROW_LIMIT else df


# Sales and claims that one task gathers by key.
FACT_ROWS_PER_TASK = 1_000_000


def dealt(t: RetailTables, df: DataFrame, *keys: str, facts: tuple[str, ...] = ("sale_records",)) -> DataFrame:
    """``df`` dealt by ``keys`` over tasks whose number grows with the rows of ``facts``.

    What one task gathers then stays the same however many sales there are.
    """
    rows = sum(t.row_count(name) for name in facts)
    return df.repartition(max(t.spark.sparkContext.defaultParallelism, -(-rows // FACT_ROWS_PER_TASK)), *keys)


def dealt_by_sale(t: RetailTables, df: DataFrame) -> DataFrame:
    """``df`` dealt by ``sale_id`` for a join of sales with ``hashed_claims``.

    Facts stored that way stay where they are, and so do sales with few claims, which can be broadcast.
    """
    if t.bucketed or t.row_count("warranty_claims") <= BROADCAST_ROW_LIMIT:
        return df
    return dealt(t, df, "sale_id", facts=("sale_records", "warranty_claims"))


# Join values over which rows with a NULL key are spread.
NULL_KEY_SPREAD = 1024


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str,
                              spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """``left.join(right, key, "left")`` that does not gather NULL keys in one task.

    A NULL key matches nothing, but a shuffle join still sends every such row
    to the one task that owns the NULL hash.  Here NULL-key rows join on a
    salt derived from the row instead, marked so that they can never match,
    which spreads them over ``spread`` tasks.
    """
    key_type = left.schema[key].dataType
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(spread)).cast(key_type)
    marked = (left.withColumn("_key_missing", F.col(key).isNull())
              .withColumn("_join_key", F.coalesce(F.col(key), salt)))
    other = (right.withColumnRenamed(key, "_join_key")
             .withColumn("_key_missing", F.lit(False)))
    return (marked.join(other, ["_key_missing", "_join_key"], "left")
            .drop("_key_missing", "_join_key"))

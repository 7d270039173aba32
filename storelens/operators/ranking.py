"""Best rows per group, ties kept.

``rank() == 1`` filters are planned by Spark with a partial group limit
before the shuffle, so only candidate rows of each task are exchanged even
for a group that holds most of the data.  A global "largest value" is found
with a one-row aggregate joined back by value, never with a window over the
whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ranked(df: DataFrame, partition: Sequence[str], value: str, descending: bool,
           max_rank: int = 1, rank_column: str = "rank") -> DataFrame:
    """Rows whose rank within ``partition`` is at most ``max_rank``.

    Ties share a rank and the next rank skips.  NULL values rank below every
    number: last when ``descending``, first otherwise.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(rank_column, F.rank().over(w)).where(F.col(rank_column) <= max_rank)


def top_rows(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest non-NULL value; empty when there is none."""
    best = df.agg(F.max(value).alias("_best"))
    return df.join(F.broadcast(best), F.col(value) == F.col("_best")).drop("_best")

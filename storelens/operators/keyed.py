"""One row per key, chosen by a fixed order so that reruns agree.

Both operators are a single aggregation, which Spark
computes partially on the map side.  A key that holds a large share of the
rows therefore sends one partial row per task through the shuffle instead of
all of its rows, and no group is ever materialised in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _nulls_last(columns: Sequence[str]) -> list[Column]:
    """Fields of a struct that sorts ascending on ``columns`` with NULL after every value.

    Strings compare by Unicode code point (UTF-8 byte order), exactly as stored.
    """
    return [part for i, c in enumerate(dict.fromkeys(columns)) for part in (F.col(c).isNull().alias(f"_null{i}"), F.col(c))]


def nulls_last_order(columns: Sequence[str]) -> Column:
    """A struct that sorts ascending on ``columns`` with NULL after every value."""
    return F.struct(*_nulls_last(columns))


def _keep(df: DataFrame, keys: Sequence[str], order: Sequence[Column], ordered: Sequence[str]) -> DataFrame:
    """The row smallest on ``order``, which holds the columns ``ordered`` under their own names."""
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    # Where the order holds the whole row, the row is sent once and not twice.
    whole = set(payload) <= set(ordered)
    smallest = F.min(F.struct(*order)) if whole else F.min_by(F.struct(*payload), F.struct(*order))
    best = df.groupBy(*keys).agg(smallest.alias("_row"))
    return best.select(*[F.col(c) for c in keys], *[F.col(f"_row.{c}").alias(c) for c in payload]) \
               .select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """Keep, for every value of ``keys``, the row smallest on ``order`` (NULL last)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _keep(df, keys, _nulls_last(order), order)


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, time_column: str,
                   ties: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row with the latest ``time_column``.

    Among rows loaded at the same instant the smallest on ``ties`` (NULL last)
    wins.  ``time_column`` is a timestamp without time zone.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    newest_first = -F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{time_column}`)")
    order = [F.col(time_column).isNull().alias("_undated"), newest_first.alias("_age"), *_nulls_last([*ties, time_column])]
    return _keep(df, keys, order, [*ties, time_column])


def first_arrival(df: DataFrame, keys: Sequence[str] | str, time_column: str,
                  ties: Sequence[str]) -> DataFrame:
    """Keep, for every key, the earliest row by ``time_column``, then by ``ties`` (NULL last)."""
    return first_per_key(df, keys, [time_column, *ties])


def dimension_survivors(df: DataFrame, key: str) -> DataFrame:
    """One row per id of a dimension: the row smallest on its other columns, NULL last."""
    return first_per_key(df, key, [c for c in df.columns if c != key])

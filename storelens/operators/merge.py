"""Keyed tables kept as a log of row versions; readers choose one version per key.

A load appends, in a partition of its own number, the versions that win over
those stored before it.  After a few dozen loads their outcome is stored as a
snapshot, so reading costs the same after a hundred loads as after one.  Nothing is ever rewritten or deleted, so a stop at any
point leaves the earlier state readable.  Choosing is a pure function of the
set of versions, and a load that is repeated appends the same rows again, so
repeats, stops and any split into loads give the same table.

Totals are a log too: each load appends what it adds to each key.  A repeated
load appends equal rows under its number, which count once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.keyed import first_arrival, latest_per_key
from storelens.sources.storage import new_version

BATCH = "batch_id"
#: Batches that readers of a log combine at most, besides a snapshot of those before.
BATCHES_READ = 20


def _parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Rows stored at ``path``; None if nothing is."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The last batch that the newest snapshot of a log covers, and where it is."""
    known = _parquet(spark, f"{path}/_snapshots", T.StructType().add("through", "long").add("folder", "string"))
    row = known.orderBy(F.desc("through"), F.desc("folder")).first() if known is not None else None
    return (row.through, row.folder if "/" in row.folder else f"{path}/{row.folder}") if row else None


def _add_snapshot(spark: SparkSession, path: str, through: int, folder: str) -> None:
    spark.createDataFrame([(through, folder)], "through long, folder string").write.mode("append").parquet(f"{path}/_snapshots")


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a log with their ``batch_id``, under a declared schema; none when it does not exist yet.

    Rows that a snapshot covers come from it, under its last batch.
    """
    whole = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    rows, snapshot = _parquet(spark, path, whole), _snapshot(spark, path)
    if rows is None:
        return spark.createDataFrame([], whole)
    if snapshot is None:
        return rows
    through, folder = snapshot
    return rows.where(F.col(BATCH) > through).unionByName(spark.read.schema(schema).parquet(folder).withColumn(BATCH, F.lit(through).cast("long")))


def compact_log(spark: SparkSession, path: str, batch_id: int, current: Callable[[], DataFrame]) -> None:
    """Before batch ``batch_id``, store what earlier batches amount to, if more than ``BATCHES_READ`` have come since last time.

    Readers then read this snapshot and the batches after it.  A snapshot counts
    once it is complete, and earlier files stay until their owner deletes them.
    """
    snapshot = _snapshot(spark, path)
    if batch_id - 1 - (snapshot[0] if snapshot else 0) > BATCHES_READ:
        folder = new_version(f"{path}/_compacted")
        current().write.parquet(folder)
        _add_snapshot(spark, path, batch_id - 1, folder)


def append_log(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(BATCH).parquet(path)


class VersionedTable:
    """A table with one current row per ``key``: the ``latest`` or the ``first`` loaded, ties by ``ties``, NULL last."""

    def __init__(self, path: str, schema: T.StructType, key: str, ties: Sequence[str], keep: str = "latest") -> None:
        self.path, self.schema, self.key, self.ties = path, schema, key, ties
        self.choose = partial({"latest": latest_per_key, "first": first_arrival}[keep],
                              keys=key, time_column="loaded_at", ties=ties)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        log, snapshot = read_log(spark, self.path, self.schema), _snapshot(spark, self.path)
        if snapshot and log.where(F.col(BATCH) > snapshot[0]).isEmpty():
            return log.drop(BATCH)  # a snapshot has one row per key
        return self.choose(log.drop(BATCH))

    def next_batch(self, spark: SparkSession) -> int:
        return (read_log(spark, self.path, self.schema).agg(F.max(BATCH)).first()[0] or 0) + 1

    def merge(self, load: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append a load; return the rows it replaced and the rows that are new or replace them.

        Both depend only on the load and on those of smaller numbers.  Stored
        versions are read only within the load's range of keys, which skips
        most files where keys grow with time.
        """
        spark, columns = load.sparkSession, self.schema.fieldNames()
        compact_log(spark, self.path, batch_id, lambda: self.rows(spark))
        new = self.choose(load.where(F.col(self.key).isNotNull()).select(*columns))
        log = _parquet(spark, self.path, self.schema)
        if log is None:  # the first load of all, whose rows are a snapshot as they are stored
            append_log(new, self.path, batch_id)
            folder = f"{BATCH}={batch_id}"
            if _parquet(spark, f"{self.path}/{folder}", self.schema) is not None:  # no folder without rows
                _add_snapshot(spark, self.path, batch_id, folder)
        snapshot = _snapshot(spark, self.path)
        if snapshot and snapshot[0] == batch_id:
            if log is not None:  # a repeat of the first load adds only rows that are missing
                append_log(new.join(read_log(spark, self.path, self.schema).select(self.key), self.key, "left_anti").select(*columns), self.path, batch_id)
            return spark.createDataFrame([], self.schema), read_log(spark, self.path, self.schema).drop(BATCH)
        low, high = load.agg(F.min(self.key), F.max(self.key)).first()
        stored = (read_log(spark, self.path, self.schema).where(F.col(BATCH) < batch_id).drop(BATCH)
                  .where(F.col(self.key).between(low, high)))
        before = self.choose(stored.join(new.select(self.key), self.key, "left_semi").select(*columns))
        # Of equal versions the stored one wins, so that it is not appended again.
        both = before.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        append_log(self.choose(both, ties=[*self.ties, "_new"]).where("_new").drop("_new"), self.path, batch_id)
        after = self._batch(spark, batch_id)
        return before.join(after.select(self.key), self.key, "left_semi"), after

    def _batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one batch appended; a replay may have appended equal rows again."""
        return self.choose(read_log(spark, self.path, self.schema).where(F.col(BATCH) == batch_id).drop(BATCH))


def merge_into(spark: SparkSession, load: DataFrame, target: str, key: str,
               ties: Sequence[str], keep: str = "latest") -> DataFrame:
    """Merge ``load`` into the versioned table at ``target`` and return its current rows."""
    table = VersionedTable(target, load.schema, key, ties, keep)
    batch_id = table.next_batch(spark)
    table.merge(load, batch_id)
    return table.rows(spark)


def add_totals(before: DataFrame, after: DataFrame, path: str, keys: Sequence[str],
               values: Sequence[str], batch_id: int) -> None:
    """Append to the totals at ``path`` what rows ``after`` add and rows ``before`` take away, per key."""
    schema = T.StructType([before.schema[c] for c in keys])
    compact_log(before.sparkSession, path, batch_id, lambda: read_totals(before.sparkSession, path, schema, values))
    taken = before.select(*keys, *[(-F.col(v)).alias(v) for v in values])
    changes = (after.select(*keys, *values).unionByName(taken).groupBy(*keys)
               .agg(*[F.sum(v).cast("bigint").alias(v) for v in values]))
    append_log(changes, path, batch_id)


def read_totals(spark: SparkSession, path: str, keys: T.StructType, values: Sequence[str]) -> DataFrame:
    """Current totals per key."""
    schema = T.StructType([*keys.fields, *[T.StructField(v, T.LongType()) for v in values]])
    return (read_log(spark, path, schema).distinct().groupBy(*keys.fieldNames())
            .agg(*[F.sum(v).alias(v) for v in values]))

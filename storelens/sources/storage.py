"""Where jobs write their tables.

Jobs that produce tables (cleaned dimensions, facts, merged tables, report
folders, stream sinks) write under a folder the caller names.  When the
caller names none, they write under the cluster's shared folder given by
``spark.checkpoint.dir``, read from the session.  Only a local session
without that setting gets a fresh temporary folder; on a cluster a missing
setting is an error, because a machine-local folder would not be shared by
the executors.

A table that is built anew becomes a new version in its folder, and a view in
the session's catalog, such as ``storelens.dedupe_stores``, always shows the
current rows.  Versions that are no longer shown stay until their owner deletes
them.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKAGE_FOLDER = "storelens"


# Folders made for local sessions that have no shared folder, by application id.
_LOCAL_FOLDERS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; a local session without it gets its own.

    The setting cannot change once a session runs, so the folder made for a
    local session is remembered for the life of its application.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    context = spark.sparkContext
    if not (context.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name an output folder explicitly")
    folder = _LOCAL_FOLDERS.get(context.applicationId)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="storelens-")
        _LOCAL_FOLDERS[context.applicationId] = folder
    return folder


def new_version(folder: str) -> str:
    """A new folder ``version_=<time>`` under ``folder``; the greatest is the newest."""
    return f"{folder}/version_={time.strftime('%Y%m%dT%H%M%S')}{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def add_version(df: DataFrame, folder: str, *periods: str) -> str:
    """Write ``df`` as a version of the table in ``folder``, partitioned by ``periods``; return the version's path.

    It stays out of sight until ``publish`` shows it, so readers never see
    half a table, and nothing written earlier is touched.
    """
    path = new_version(f"{folder}/_versions")
    df.write.partitionBy(*periods).parquet(path)
    return path


def publish(spark: SparkSession, path: str, schema: T.StructType, table: str, *periods: str) -> DataFrame:
    """Show the version at ``path`` under the catalog name ``table`` from now on; return its rows.

    With ``periods``, the version replaces only the periods it has rows of, and
    the others keep showing their latest published rows.  Readers use the
    catalog name: the change is one step, and queries under way finish on the
    rows they started with.
    """
    database = table.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/{PACKAGE_FOLDER}/catalog/{database}.db'")
    columns = ", ".join(f"CAST(d.`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    source = f"parquet.`{path}` d"
    if periods:
        versions, version = path.rsplit("/version_=", 1)
        shown = f"{versions[:-len('_versions')]}_published"
        # One row per calendar period and version.
        now = spark.read.schema(schema).parquet(path).select(*periods).distinct().withColumn("version", F.lit(version))
        now.coalesce(1).write.mode("append").parquet(shown)
        newest = f"SELECT {', '.join(periods)}, max(version) AS version FROM parquet.`{shown}` GROUP BY ALL"
        same = " AND ".join(f"d.{p} <=> m.{p}" for p in periods)
        source = f"parquet.`{versions}` d JOIN ({newest}) m ON d.version_ = m.version AND {same}"
        if spark.read.parquet(shown).isEmpty():  # no version has any rows, nor files
            columns, source = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema), "range(0)"
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {'/*+ BROADCAST(m) */ ' if periods else ''}{columns} FROM {source}")
    return spark.table(table)


def read_published(spark: SparkSession, folder: str, schema: T.StructType, *periods: str) -> DataFrame:
    """The rows that the table in ``folder`` shows for each of its periods; none before its first version."""
    try:
        shown = spark.read.parquet(f"{folder}/_published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = shown.groupBy(*(F.col(p).alias(f"_{p}") for p in periods)).agg(F.max("version").alias("_version"))
    same = reduce(Column.__and__, (F.col(p).eqNullSafe(F.col(f"_{p}")) for p in periods))
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("version_", T.StringType())])).parquet(f"{folder}/_versions")
    return stored.join(F.broadcast(newest), same & (F.col("version_") == F.col("_version"))).select(*schema.fieldNames())


def replace_table(df: DataFrame, folder: str, table: str, *periods: str) -> DataFrame:
    """Write ``df`` to ``folder`` and show it under the catalog name ``table`` in place of any earlier version."""
    return publish(df.sparkSession, add_version(df, folder, *periods), df.schema, table, *periods)


def output_path(spark: SparkSession, job: str, output: str | None = None) -> str:
    """``output`` if given, else a new run folder ``<spark.checkpoint.dir>/storelens/<job>/<run>``.

    A new folder per unnamed run keeps results of different inputs apart;
    callers that want a table replaced in place name the folder.
    """
    if output:
        return output.rstrip("/")
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{shared_dir(spark)}/{PACKAGE_FOLDER}/{job}/{run}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/{PACKAGE_FOLDER}/checkpoints")
    return folder

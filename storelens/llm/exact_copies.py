"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A text is cut where its content says so: at the first sentence or line end
past a least length.  Each distinct chunk moves once, to verify that equal
chunk identifiers mean equal chunks.  From then on a document is its ordered
list of identifiers, about a hundredth of its size, and two documents are
copies when the lists are equal.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import other_columns_aside, read_documents

#: Chunks end at the first sentence or line end past 512 characters, at 4,096 at the latest.
CHUNK = r"(?s).{512,4096}?(?:[.!?。]\s|\n|\z)|.{1,4096}"

#: Chunk identifiers, tried in this order until one is verified.
IDENTIFIERS: Sequence[Callable[[Column], Column]] = (F.xxhash64, lambda chunk: F.sha2(chunk, 256))


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def tells_chunks_apart(docs: DataFrame, identifier: Callable[[Column], Column]) -> bool:
    """Whether no two different chunks of the texts share an identifier."""
    chunks = docs.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
    distinct = chunks.groupBy(identifier(F.col("chunk")).alias("id"), "chunk").agg(F.lit(1).alias("one"))
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


@other_columns_aside
def mark_exact_copies(docs: DataFrame, identifiers: Sequence[Callable[[Column], Column]] = IDENTIFIERS) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``docs`` has ``doc_id`` and ``text``; other columns are carried along, and
    result columns replace those of the same name.  Texts are equal when they
    are identical; null counts as empty.  Of equal texts the row with the
    largest ``doc_id`` stays; a null ``doc_id`` is smaller than any number.
    If rows repeat that ``doc_id`` too, exactly one of them stays.
    """
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    identifier = next((f for f in identifiers[:-1] if tells_chunks_apart(whole, f)), identifiers[-1])
    listed = (docs
              .withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
              .withColumn("_recipe", F.transform(_chunks(F.coalesce("text", F.lit(""))), lambda chunk: identifier(chunk))))
    groups = (listed.groupBy("_recipe")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    found = (listed.join(groups, "_recipe", "left")
             .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")))
             .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
             .repartition("_recipe", "doc_id"))  # so that the join can split a large group
    # Only rows that repeat a doc_id and a text meet in one window.
    first = F.row_number().over(Window.partitionBy("_recipe", "doc_id").orderBy("text_sha256")) == 1
    return (found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & first).drop("_recipe"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document: which document of its group of equal texts stays."""
    found = mark_exact_copies(read_documents(spark, tables_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

"""Prepares a corpus for training: five stages from raw documents to encoded ones.

Toxic documents go first, then exact copies, near copies and documents with
benchmark passages; what is left is encoded.  Every stage but the last returns
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.benchmark_leaks import find_leaks
from storelens.llm.exact_copies import mark_exact_copies
from storelens.llm.near_copies import fingerprint, group_near_copies
from storelens.llm.sentencepieces import digest_pieces, piece_model
from storelens.llm.toxicity import toxicity_score, train_toxicity
from storelens.sources.storage import output_path

#: Score from which a document counts as toxic.
TOXIC = 0.7


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that no operator's column can clash with them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*(c if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from all labelled ones, is below the limit."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity_score("text", model) < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _unpacked(mark_exact_copies(_packed(docs)).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    path = output_path(spark, "fingerprints")
    _packed(docs).withColumn("fingerprint", fingerprint("text")).write.parquet(path)
    grouped = group_near_copies(spark.read.parquet(path))
    first = F.row_number().over(Window.partitionBy("component_id", "doc_id").orderBy("fingerprint")) == 1
    return _unpacked(grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).withColumn("_first", first).where("_first"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _unpacked(find_leaks(_packed(docs), benchmark).where(F.size("leaks") == 0), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number and digests of the SentencePiece ids of each document, and of the text decoded from them."""
    return digest_pieces(docs.select("doc_id", "text"), piece_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = output_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs

"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The weights come from follow-the-regularised-leader updates: each feature has
its own learning rate, and an L1 penalty leaves most weights at exactly zero,
so that the model is a short list that goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .corpus import (LETTER_BYTES, document_features, fold, lower_ascii, mixed, one_after_another, read_documents,
                     text_slices, training_sample, word_hashes, word_spans)

#: Bytes of text turned into features at once; each word has four features, so this is less than elsewhere.
FEATURE_SLICE_BYTES = 512 << 10
#: Features are hashed to this many bits.
FEATURE_BITS = 20
#: Labelled rows to learn from; of more, a sample of about this size.
TRAINING_ROWS = 20_000
PASSES = 3
RATE, STEADY, L1, L2 = 1.0, 1.0, 3.0, 0.1
#: First bytes of a word that stand for all its endings.
STEM_BYTES = 4


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of texts: distinct hashed features, and where each text's start.

    Features are words, word stems, word pairs, and pairs with one word between.
    """
    for _, _, data, bounds in text_slices(texts, FEATURE_SLICE_BYTES):
        data = lower_ascii(data)
        starts, ends, before = word_spans(data, bounds, LETTER_BYTES)
        words = word_hashes(data, starts, ends)
        last = np.repeat(before[1:], np.diff(before))  # the end of each word's text
        at = np.arange(len(words))
        owners = np.repeat(np.arange(len(before) - 1), np.diff(before))
        stems = word_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))
        codes, docs = [words, mixed(stems)], [owners, owners]
        for gap in (1, 2):
            first = np.flatnonzero(at + gap < last)
            codes.append(mixed(words[first] * np.uint64(2 * gap + 1) + words[first + gap]))
            docs.append(owners[first])
        codes, docs = np.concatenate(codes), np.concatenate(docs)
        order = np.argsort(docs, kind="stable")
        yield document_features(codes[order], np.searchsorted(docs[order], np.arange(len(before))), FEATURE_BITS)


def fit(features: list[np.ndarray], labels: np.ndarray, passes: int = PASSES) -> tuple[np.ndarray, np.ndarray, float]:
    """Features with weights other than zero, their weights, and the constant."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    features = [np.append(f, 1 << FEATURE_BITS) for f in features]  # the last is the constant

    def weights(at: np.ndarray | slice) -> np.ndarray:
        over = np.maximum(np.abs(z[at]) - L1, 0)
        return -np.sign(z[at]) * over / ((STEADY + np.sqrt(n[at])) / RATE + L2)

    for _ in range(passes):
        for own, label in zip(features, labels, strict=True):
            w = weights(own)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[own])
            n[own] += slope * slope
            z[own] += slope - (np.sqrt(n[own]) - root) / RATE * w
    w = weights(slice(None))
    kept = np.flatnonzero(w[:-1])
    return kept, w[kept], float(w[-1])


def _train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, labels = [], []
    for batch in batches:
        features += [np.frombuffer(x, np.uint32) for x in batch["features"].to_pylist()]
        labels += batch["label"].to_pylist()
    kept, weights, constant = fit(features, np.array(labels, float))
    yield pa.RecordBatch.from_pydict({"feature": pa.array(np.append(kept, -1), pa.int64()), "weight": np.append(weights, constant)})


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([f[a:b].tobytes() for f, at in word_features(texts) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())


def train_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Weights by feature and the constant, from ``doc_id``, ``text`` and a 0/1 ``label``; rows with a null label don't count.

    Without labelled rows every text scores 0.5; with labels of one class,
    every text scores near that class.
    """
    sample = training_sample(labelled.where("label is not null"), rows)
    features = sample.select("doc_id", F.col("label").cast("double").alias("label"), _features("text").alias("features"))
    found = one_after_another(features).mapInArrow(_train, "feature long, weight double").toPandas()
    if found.empty:
        return np.zeros(1 << FEATURE_BITS, np.float32), 0.0
    known = found[found.feature >= 0]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[known.feature] = known.weight
    return weights, float(found.weight[found.feature < 0].iloc[0])


def toxicity_score(text: Column | str, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is toxic; null texts count as empty."""
    weights, constant = model
    kept = np.flatnonzero(weights)
    values = weights[kept]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        dense, out = np.zeros(1 << FEATURE_BITS), []
        dense[kept] = values
        for own, at in word_features(texts):
            sums = np.append(0, np.cumsum(dense[own]))
            out.append(1 / (1 + np.exp(-(sums[at[1:]] - sums[at[:-1]] + constant))))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return score(text)


def toxicity_scores(spark: SparkSession, tables_dir: str, folds: int = 3, held: int = 1, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from labelled rows outside fold ``held``."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs.where(fold("doc_id", folds) != held).join(labels, "doc_id"))
    return (docs.select("doc_id", (fold("doc_id", folds) == held).alias("held_out"), toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))

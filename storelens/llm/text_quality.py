"""Quality scores from naive Bayes features and a linear support vector machine.

A text is the set of its runs of three bytes, punctuation and case included,
and of words said twice or three times in a row.  Each run present counts as much as the logarithm of the ratio of
its shares in good and poor texts, counted over all labelled rows.  A linear
model with hinge loss is fitted to these by dual coordinate descent, and a
logistic curve through the margins of rows set aside turns them into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .corpus import (document_features, fold, mixed, one_after_another, read_documents, text_slices, training_sample,
                     with_labels, word_hashes, word_spans)

#: Features are hashed to this many bits.
FEATURE_BITS = 18
#: Labelled rows the support vector machine is fitted to; of more, a sample of about this size.
TRAINING_ROWS = 20_000
COST, PASSES, SMOOTHING = 1.0, 10, 1.0
#: Codes beyond all runs of three bytes.
REPEATED = 1 << 40


class Model(NamedTuple):
    """Weight of each feature before a text's length is allowed for, its square, and the curve from margin to probability."""

    weights: np.ndarray
    squares: np.ndarray
    slope: float
    middle: float


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per run of texts: distinct hashed runs of three bytes and of equal words, and where each text's start."""
    for _, _, data, bounds in text_slices(texts):
        sizes = np.diff(bounds)
        room = np.repeat(bounds[1:], sizes) - np.arange(len(data))  # bytes left in the text
        wide = np.append(data, np.zeros(2, np.uint8)).astype(np.uint64) + np.uint64(1)
        codes = wide[:-2] | np.where(room > 1, wide[1:-1] << np.uint64(9), 0) | np.where(room > 2, wide[2:] << np.uint64(18), 0)
        starts, ends, before = word_spans(data, bounds)
        words = word_hashes(data, starts, ends)
        same = np.flatnonzero(words[1:] == words[:-1]) + 1
        same = same[~np.isin(same, before)]
        run = np.append(False, same[1:] == same[:-1] + 1)[:len(same)]
        # A repeated word takes the place of its first byte's run, a word said three times that of its last byte's.
        codes[starts[same]] = REPEATED
        codes[ends[same[run]] - 1] = REPEATED + 1
        yield document_features(mixed(codes), bounds, FEATURE_BITS)


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([f[a:b].tobytes() for f, at in text_features(texts) for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that have a feature; feature -1 counts the texts."""
    counts = np.zeros((2, (1 << FEATURE_BITS) + 1), np.int64)
    for batch in batches:
        labels = np.asarray(batch["label"]).astype(int)
        done = 0
        for own, at in text_features(batch["text"]):
            mine = np.repeat(labels[done:done + len(at) - 1], np.diff(at))
            for label in (0, 1):
                counts[label, :-1] += np.bincount(own[mine == label], minlength=1 << FEATURE_BITS)
            done += len(at) - 1
        counts[:, -1] += np.bincount(labels, minlength=2)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_pydict({"feature": np.where(seen == 1 << FEATURE_BITS, -1, seen), "poor": counts[0, seen], "good": counts[1, seen]})


def count_ratios(labelled: DataFrame) -> np.ndarray:
    """Logarithm of the ratio of each feature's shares in good and poor texts, over all rows."""
    found = (labelled.mapInArrow(_counts, "feature long, poor long, good long")
             .groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas())
    counts, texts = found[found.feature >= 0], found[found.feature < 0]
    ratios = np.zeros(1 << FEATURE_BITS)
    share = lambda name: np.log((counts[name] + SMOOTHING) / (texts[name].sum() + 2 * SMOOTHING))
    ratios[counts.feature] = share("good") - share("poor")
    return ratios


def fit(features: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> Model:
    """Dual coordinate descent on four fifths of the rows, then a logistic curve through the margins of the rest."""
    signs = np.where(labels > 0, 1.0, -1.0)
    norms = [np.sqrt((ratios[f] ** 2).sum()) or 1.0 for f in features]
    w, constant = np.zeros(len(ratios)), 0.0
    order = np.random.default_rng(0)
    fitted = np.flatnonzero(np.arange(len(labels)) % 5 > 0)
    duals = np.zeros(len(labels))
    scaled = {i: ratios[features[i]] / norms[i] for i in fitted.tolist()}
    for _ in range(PASSES):
        for i in order.permutation(fitted).tolist():
            x, own = scaled[i], features[i]
            slope = signs[i] * (w[own] @ x + constant) - 1
            new = min(max(duals[i] - slope / 2, 0), COST)  # each row and its constant have length 1
            step, duals[i] = (new - duals[i]) * signs[i], new
            w[own] += step * x
            constant += step
    margins = lambda rows: np.array([w[features[i]] @ ratios[features[i]] / norms[i] + constant for i in rows.tolist()])
    aside = np.flatnonzero(np.arange(len(labels)) % 5 == 0)
    x, y, slope, middle = margins(aside), labels[aside] > 0, 1.0, 0.0
    y = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    for _ in range(100):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(slope * x + middle, -35, 35)))
        v = p * (1 - p) + 1e-9
        hessian = np.array([[v @ (x * x) + 1e-6, v @ x], [v @ x, v.sum() + 1e-6]])
        change = np.linalg.solve(hessian, [(y - p) @ x, (y - p).sum()])
        slope, middle = slope + change[0] * min(1, 2 / np.abs(change).max()), middle + change[1] * min(1, 2 / np.abs(change).max())
    return Model((w * ratios).astype(np.float32), (ratios ** 2).astype(np.float32), slope, middle + slope * constant)


def _train(ratios: np.ndarray):
    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in batches:
            features += [np.frombuffer(x, np.uint32) for x in batch["features"].to_pylist()]
            labels += batch["label"].to_pylist()
        model = fit(features, np.array(labels), ratios)
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "slope": [model.slope], "middle": [model.middle]})

    return train


def train_quality(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model from ``doc_id``, ``text`` and a 0/1 ``label``; rows with a null label don't count.

    Without labelled rows every text scores 0.5; with labels of one class,
    every text scores nearer to that class.
    """
    labelled = labelled.where("label is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    ratios = count_ratios(labelled.select("text", "label"))
    features = training_sample(labelled, rows).select("doc_id", "label", _features("text").alias("features"))
    found = one_after_another(features).mapInArrow(_train(ratios), "weights binary, slope double, middle double").first()
    if found is None:
        return Model(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1 << FEATURE_BITS, np.float32), 0.0, 0.0)
    return Model(np.frombuffer(found.weights, np.float32), (ratios ** 2).astype(np.float32), found.slope, found.middle)


def quality_score(text: Column | str, model: Model) -> Column:
    """Probability that a text is good; null texts count as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for own, at in text_features(texts):
            total = lambda values: np.diff(np.append(0, np.cumsum(values[own], dtype=float))[at])
            norm = np.sqrt(total(model.squares))
            out.append(1 / (1 + np.exp(-(model.slope * total(model.weights) / np.where(norm > 1e-6, norm, 1) + model.middle))))
        return pa.array(np.concatenate(out), pa.float64())

    return score(text)


def quality_scores(spark: SparkSession, tables_dir: str, folds: int = 5, held: int = 0, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from labelled rows outside fold ``held``."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(with_labels(docs.where(fold("doc_id", folds) != held), labels))
    return (docs.select("doc_id", (fold("doc_id", folds) == held).alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))

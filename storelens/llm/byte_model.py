"""Text probabilities by prediction by partial matching over bytes, beside a word-count base line.

The model counts which byte follows each context of up to four bytes in the
training texts, and keeps every context.  A byte is predicted from the longest known context; if it
never followed there, the model escapes to the next shorter context.  Each
different byte seen gives half a count to the escape, and bytes that the longer
context had already offered are left out below it.  Before every byte, and after
the last, the text may end; the share of places where training texts do is its chance.

A byte and its context are a run.  Each task has the probabilities of the
commonest runs; those of all others are joined in Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.storage import ensure_checkpoint_dir

from .corpus import fold, lower_ascii, read_documents, text_slices, whole_word_hashes, word_spans

#: Bytes of context.
ORDER = 4
#: Commonest runs whose probabilities go to every task; those of all others are joined.
COMMON_RUNS = 1_000_000
#: Commonest words whose counts go to every task; the counts of all others are joined.
COMMON_WORDS = 200_000
#: Distinct keys a task counts before it merges them.
HELD_KEYS = 3_000_000
#: Counts as the word that ends each text.
END = np.uint64(0x5EED0E4D)

_WORDS, _RUNS = 0, 1
_SCORE = pa.struct([("n_tokens", pa.int64()), ("score", pa.float64()), ("common", pa.float64()),
                    ("known", pa.int64()), ("rare", pa.list_(pa.int64())), ("rare_runs", pa.list_(pa.int64()))])
_TABLES: dict[str, RunTable] = {}


def _with_contexts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with ``ORDER`` zero bytes before each text, and the places of the texts' own bytes."""
    at = np.arange(len(data)) + np.repeat(np.arange(1, len(bounds)) * ORDER, np.diff(bounds))
    padded = np.zeros(len(data) + ORDER * (len(bounds) - 1), np.uint8)
    padded[at] = data
    return padded, at


def _runs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every byte with the ``ORDER`` bytes before it, as a number."""
    padded, at = _with_contexts(data, bounds)
    runs = np.zeros(len(at), np.int64)
    for back in range(ORDER, -1, -1):
        runs = runs << 8 | padded[at - back]
    return runs


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of them before each text; ends of texts are not included."""
    data = lower_ascii(data)
    return whole_word_hashes(data, bounds), word_spans(data, bounds)[2]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_WORDS: [], _RUNS: []}
    for batch, learned in ((b.filter(pc.equal(b["learned"], own)), own) for b in batches for own in (True, False)):
        for first, last, data, bounds in text_slices(batch["text"]):
            runs, counts = np.unique(_runs(data, bounds), return_counts=True)
            held[_RUNS].append((runs.view(np.uint64), counts * learned))
            if learned:
                words, _ = _tokens(data, bounds)
                held[_WORDS] += [np.unique(words, return_counts=True), (np.array([END]), np.array([last - first]))]
            for kind, parts in held.items():
                if sum(len(k) for k, _ in parts[1:]) > HELD_KEYS:
                    held[kind] = [_merged(parts)]
    for kind, parts in held.items():
        keys, counts = _merged(parts) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for at in range(0, len(keys), 100_000):
            some = slice(at, at + 100_000)
            yield pa.RecordBatch.from_pydict({"kind": np.full(len(keys[some]), kind, np.int32), "key": keys[some].view(np.int64), "n": counts[some]})


def corpus_counts(texts: DataFrame, learned: Column) -> DataFrame:
    """``n`` of every word (``kind`` 0) and of every run (``kind`` 1) in the ``learned`` texts.

    Runs that only other texts have are there too, with an ``n`` of zero.
    """
    return (texts.select("text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(_count, "kind int, key long, n long")
            .groupBy("kind", "key").agg(F.sum("n").alias("n")))


class ByteModel:
    """Log10 probability of every byte after every known context.

    ``levels`` has, for contexts of 0, 1, ... bytes, runs of the context and
    the byte that follows, as numbers, and how often each occurs.  With a
    ``shorter`` model, they go on from its longest contexts.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], shorter: ByteModel | None = None) -> None:
        self.order = shorter.order if shorter else -1
        self.contexts = shorter.contexts if shorter else np.zeros(1, np.int64)
        self.seen = shorter.seen if shorter else np.ones((1, 256), np.float32)
        self.after = shorter.after if shorter else np.zeros((1, 256), np.float32)
        tables = []
        for runs, counts in levels:
            self.order += 1
            runs = runs.astype(np.int64)
            contexts = np.unique(runs >> 8) if self.order else np.zeros(1, np.int64)
            seen = np.zeros((len(contexts), 256), np.float32)
            seen[np.searchsorted(contexts, runs >> 8), runs & 255] = counts
            up = np.searchsorted(self.contexts, contexts & (1 << 8 * max(0, self.order - 1)) - 1)
            table, self.after = self._level(seen, self.seen[up], self.after[up], self.order == 0)
            tables.append(table)
            self.contexts, self.seen = contexts, seen
        self.longest = tables[-1]
        self.table = np.concatenate(tables).reshape(-1)

    @staticmethod
    def _level(seen: np.ndarray, below: np.ndarray, after: np.ndarray, root: bool) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities at contexts, and those of other bytes once the context has been escaped."""
        half = 0 if root else 0.5  # each byte seen gives half a count to the escape
        with np.errstate(divide="ignore", invalid="ignore"):
            fresh = np.where(seen > 0, 0, below)  # what the shorter context offers besides
            kinds, total = (fresh > 0).sum(axis=1, keepdims=True), np.log10(fresh.sum(axis=1, keepdims=True))
            after = np.where(kinds == 0, after, np.where(fresh > 0, np.log10(fresh - half), np.log10(kinds / 2) + after) - total)
            kinds, total = (seen > 0).sum(axis=1, keepdims=True), np.log10(seen.sum(axis=1, keepdims=True))
            table = np.where(kinds == 0, after, np.where(seen > 0, np.log10(seen - 0.5), np.log10(kinds / 2) + after) - total)
        return table.astype(np.float32), after.astype(np.float32)

    def scores(self, runs: np.ndarray) -> np.ndarray:
        """Log10 probability of each run's last byte after its context, one of the longest."""
        return self.longest[np.searchsorted(self.contexts, runs >> 8), runs & 255]


class RunTable:
    """Log10 probabilities of some runs, given from the rarest to the commonest."""

    SLOTS = 22

    def __init__(self, runs: np.ndarray, scores: np.ndarray) -> None:
        order = np.argsort(runs)
        self.runs, self.scores = np.append(-1, runs[order]), np.append(0, scores[order]).astype(np.float32)
        self.places = np.zeros(1 << self.SLOTS, np.int32)
        self.places[self._slots(runs)] = np.searchsorted(self.runs, runs)  # of runs that share a slot, the commonest stays

    def _slots(self, runs: np.ndarray) -> np.ndarray:
        return (runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.SLOTS)).view(np.int64)

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each run is in the table, and its log10 probability, or zero."""
        places = self.places[self._slots(runs)]
        other = np.flatnonzero(self.runs[places] != runs)
        places[other] = np.minimum(np.searchsorted(self.runs, runs[other]), len(self.runs) - 1)
        known = self.runs[places] == runs
        return known, np.where(known, self.scores[places], 0)


def _columns(rows: DataFrame) -> tuple[np.ndarray, ...]:
    """The columns as arrays; as Arrow data they take a tenth of the memory of collected rows."""
    return tuple(column.to_numpy() for column in rows.toArrow().columns)


def _commonest(rows: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the largest counts, ``most`` at most: all those from one of a few hundred steps of size upwards."""
    step = F.floor(F.log(F.col(count)) * 10)
    cut, left = None, most
    for level, size in sorted(map(tuple, rows.groupBy(step).count().collect()), reverse=True):
        left -= size
        if left < 0:
            break
        cut = level
    return rows.where(step >= cut) if cut is not None else rows.limit(0)


def _run_scores(levels: list[tuple[np.ndarray, np.ndarray]]):
    """A function over runs in the order of their contexts without the first byte; no such context is cut by a task's end."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter, runs, counts = ByteModel(levels), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                runs, counts = np.append(runs, batch["key"]), np.append(counts, batch["n"])
            if not len(runs):
                continue
            contexts = runs >> 8 & (1 << 8 * (ORDER - 1)) - 1
            whole = len(runs) if batch is None else int(np.searchsorted(contexts, contexts[-1]))  # the last may go on
            if whole:
                own, n = runs[:whole], counts[:whole]
                ends, at = np.unique(own & (1 << 8 * ORDER) - 1, return_inverse=True)
                model = ByteModel([(ends, np.bincount(at, n)), (own, n)], shorter)
                yield pa.RecordBatch.from_pydict({"key": own, "n": n, "score": model.scores(own)})
                runs, counts = runs[whole:], counts[whole:]

    return score


def run_scores(counts: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``score`` of every run: the log10 probability of its last byte after the others."""
    runs, levels = counts.where(F.col("kind") == _RUNS), []
    for order in range(ORDER - 1):
        levels.append(_columns(runs.groupBy(F.col("key").bitwiseAND((1 << 8 * (order + 1)) - 1).alias("run")).agg(F.sum("n").alias("n"))))
    context = F.shiftright("key", 8).bitwiseAND((1 << 8 * (ORDER - 1)) - 1)
    return (runs.select("key", "n").repartition(context).sortWithinPartitions(context)
            .mapInArrow(_run_scores(levels), "key long, n long, score float"))


def _scorer(runs: np.ndarray, run_logs: np.ndarray, words: np.ndarray, counts: np.ndarray):
    """A column function from texts to the parts of their score and of the base line that are known here."""
    name = uuid.uuid4().hex

    @F.arrow_udf("struct<n_tokens: bigint, score: double, common: double, known: bigint, rare: array<bigint>, rare_runs: array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        if name not in _TABLES:
            _TABLES.clear()
            _TABLES[name] = RunTable(runs, run_logs)
        out = []
        for _, _, data, bounds in text_slices(texts):
            own = _runs(data, bounds)
            found, logs = _TABLES[name].find(own)
            scores = np.diff(np.append(0, np.cumsum(logs, dtype=np.float64))[bounds])
            rare_runs = np.split(own[~found], np.append(0, np.cumsum(~found))[bounds[1:-1]])
            tokens, before = _tokens(data, bounds)
            tokens, before = np.insert(tokens, before[1:], END), before + np.arange(len(before))
            place = np.minimum(np.searchsorted(words, tokens), max(0, len(words) - 1))
            common = words[place] == tokens if len(words) else np.zeros(len(tokens), bool)
            sums = np.append(0, np.cumsum(np.where(common, np.log10(counts[place] + 0.1) if len(words) else 0, 0)))
            seen = np.append(0, np.cumsum(common))
            rare = tokens[~common].view(np.int64)
            out += [{"n_tokens": int(b - a), "score": float(s), "common": float(sums[b] - sums[a]), "known": int(seen[b] - seen[a]),
                     "rare": rare[a - seen[a]:b - seen[b]], "rare_runs": r} for a, b, s, r in zip(before[:-1], before[1:], scores, rare_runs, strict=True)]
        return pa.array(out, _SCORE)

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` without ``text``, with the model's ``score`` and the base line of word counts.

    Both learn from the rows that are not ``held_out``.  Null texts count as
    empty: one end token, and the model's chance that a text ends at once.
    Columns with the names of results are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = corpus_counts(docs, ~held_out).checkpoint()
    words = counts.where(F.col("kind") == _WORDS)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    keys, often = _columns(_commonest(words, "n", COMMON_WORDS).select("key", "n"))
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    runs = run_scores(counts).checkpoint()
    common, n, logs = _columns(_commonest(runs.where("n > 0"), "n", COMMON_RUNS).select("key", "n", "score"))
    rising = np.argsort(n)
    score = _scorer(common[rising], logs[rising], keys[order], often[order])
    end = words.where(F.col("key") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    places = runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + end + 1
    ended, goes_on = log10(end / places), log10(1 - end / places)
    results = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in docs.columns if c != "text" and c not in results]
    scored = (docs.withColumn("held_out", held_out).withColumn("_row", F.monotonically_increasing_id())
              .select("_row", F.struct("held_out", *others).alias("_doc"), score("text").alias("_s"),
                      (F.coalesce(F.octet_length("text"), F.lit(0)) * goes_on + ended).alias("_length")).checkpoint())
    rare_words = (scored.select("_row", F.explode("_s.rare").alias("key")).join(words.select("key", "n"), "key", "left")
                  .select("_row", F.log10(F.coalesce("n", F.lit(0)) + 0.1).alias("base"), F.col("n").isNotNull().cast("long").alias("found"), F.lit(0.0).alias("score")))
    rare_runs = (scored.select("_row", F.explode("_s.rare_runs").alias("key")).join(runs.select("key", "score"), "key")
                 .select("_row", F.lit(0.0).alias("base"), F.lit(0).cast("long").alias("found"), F.col("score").cast("double")))
    rare = (rare_words.union(rare_runs).groupBy("_row")
            .agg(F.sum("base").alias("sum"), F.sum("found").alias("found"), F.sum("score").alias("run_sum")))
    share = F.log10(F.lit(total.n + 0.1 * (total.kinds + 1)))
    return scored.join(rare, "_row", "left").select(
        "_doc.*", "_s.n_tokens", (F.col("_s.known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("_s.common") + F.coalesce("sum", F.lit(0.0)) - F.col("_s.n_tokens") * share).alias("base_score"), (F.col("_s.score") + F.col("_length") + F.coalesce("run_sum", F.lit(0.0))).alias("score"))


def text_probabilities(spark: SparkSession, tables_dir: str, folds: int = 10, held: int = 0) -> DataFrame:
    """Log10 probability of every document, learned from the documents outside fold ``held``."""
    return (score_texts(read_documents(spark, tables_dir), fold("doc_id", folds) == held)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))

"""Documents that contain passages of a benchmark.

Every benchmark item is compared with windows of its own length in words.
A window similar to an item has at least four fifths of its five-word runs, so
it has one of any larger choice than the fifth left over.  The item's rarest
runs are chosen and joined with the runs of the documents, which gives each
text its few possible items; benchmark and documents may both be of any size.
In those texts, a window's SimHash fingerprint is looked up in an index of the
items' fingerprints, cut into eight blocks: of two fingerprints within the
radius, one block differs in an eighth of it at most, so no item within the
radius is missed.  Items found are then compared run by run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.storage import output_path

from .corpus import LETTER_BYTES, lower_ascii, other_columns_aside, read_documents, text_slices, window_hashes, word_hashes, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with a similarity of 0.8 differ in about 10 of 64 bits, with a standard deviation of 3.
RADIUS = 24
#: Items compared at once with a batch of texts; more take more passes over the batch.
ITEMS_AT_ONCE = 20_000
#: Runs of documents pass a filter of this many bits (8 MB) before they are joined, whatever the benchmark's size.
FILTER_BITS = 26
#: Bytes of possible items up to which all tasks get them; more are joined by a shuffle.
BROADCAST_BYTES = 32 << 20

MATCHES = "array<struct<item_id: bigint, first_word: bigint, words: bigint, similarity: double>>"
_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("words", pa.int64()), ("similarity", pa.float64())]))


def _runs_of_each(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words of each text, and the hashes of its five-word runs; fewer words are one run."""
    for _, _, data, bounds in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, before = word_spans(data, bounds, LETTER_BYTES)
        hashes = word_hashes(data, starts, ends)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            yield b - a, window_hashes(hashes[a:b], min(SHINGLE_WORDS, b - a)) if b > a else np.zeros(0, np.uint64)


def _votes(shingles: np.ndarray) -> np.ndarray:
    """Per shingle hash, +1 or -1 for each of its 64 bits."""
    return np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32) * 2 - 1


def _prints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64)[:, 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles in common over all shingles, each counted as often as it occurs."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return (a & b).total() / max(1, (a | b).total())


class HammingIndex:
    """Finds all fingerprints within a radius of given ones."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS) -> None:
        self.prints, self.radius = prints, radius
        values, blocks = np.arange(256, dtype=np.uint8), prints.view(np.uint8).reshape(-1, 8)
        self.near = [np.packbits(np.bitwise_count(values[:, None] ^ blocks[:, k]) <= radius // 8, axis=1) for k in range(8)]

    def find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``prints`` and in the index of all pairs within the radius."""
        blocks = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)
        maybe = reduce(np.bitwise_or, (near[blocks[:, k]] for k, near in enumerate(self.near)))
        mine, other = np.nonzero(np.unpackbits(maybe, axis=1, count=len(self.prints)))
        close = np.bitwise_count(prints[mine] ^ self.prints[other]) <= self.radius
        return mine[close], other[close]


class ItemIndex:
    """Benchmark items by the word runs they have and by fingerprint."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self.ids = [i for i, _ in items]
        words, self.shingles = zip(*_runs_of_each(pa.array([t for _, t in items], pa.string())), strict=True)
        self.words = np.array(words, np.int64)
        self.sizes = sorted({min(SHINGLE_WORDS, n) for n in self.words.tolist() if n})
        flat = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(items)), [len(s) for s in self.shingles])
        order = np.argsort(flat, kind="stable")
        self.flat, self.owners = flat[order], owners[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[flat >> np.uint64(42)] = True
        prints = np.array([_prints(_votes(s).sum(axis=0)[None])[0] if len(s) else 0 for s in self.shingles], np.uint64)
        self.by_size = {n: (at, HammingIndex(prints[at])) for n in set(self.words.tolist()) - {0} for at in [np.flatnonzero(self.words == n)]}

    def _hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of shingles that items have, and the items."""
        at = np.flatnonzero(self.known[shingles >> np.uint64(42)])
        low, high = (np.searchsorted(self.flat, shingles[at], side) for side in ("left", "right"))
        places = np.repeat(at, high - low)
        runs = np.arange(len(places)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        return places, self.owners[np.repeat(low, high - low) + runs]

    def matches(self, words: np.ndarray, hits: list[tuple[int, int]]) -> list[tuple[int, int, int, float]]:
        """Item, first word, words and similarity of the best window for each item that a text contains."""
        best: dict[int, tuple[float, int, int]] = {}
        reach: dict[int, set[int]] = {}
        for place, item in hits:
            n = int(self.words[item])
            last = max(0, len(words) - n)
            reach.setdefault(n, set()).update(range(max(0, min(last, place - n + 1)), min(place, last) + 1))
        for n, starts in reach.items():
            size, length = min(SHINGLE_WORDS, n), min(n, len(words))
            if length < size:
                continue
            starts = np.array(sorted(starts))
            shingles = window_hashes(words, size)
            sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_votes(shingles), axis=0, dtype=np.int32)])
            prints = _prints(sums[starts + length - size + 1] - sums[starts])
            items, index = self.by_size[n]
            for k, other in zip(*index.find(prints), strict=True):
                start, item = int(starts[k]), int(items[other])
                same = weighted_similarity(shingles[start:start + length - size + 1], self.shingles[item])
                if same >= SIMILARITY and same > best.get(item, (0,))[0]:
                    best[item] = same, start, length
        return [(self.ids[i], start, length, same) for i, (same, start, length) in sorted(best.items())]

    def search(self, texts: pa.Array) -> Iterator[list[tuple[int, int, int, float]]]:
        for _, _, data, bounds in text_slices(texts):
            data = lower_ascii(data)
            starts, ends, before = word_spans(data, bounds, LETTER_BYTES)
            words = word_hashes(data, starts, ends)
            hits: dict[int, list[tuple[int, int]]] = {}
            for size in self.sizes:
                places, items = self._hits(window_hashes(words, size))
                docs = np.searchsorted(before, places, "right") - 1
                inside = places + size <= before[docs + 1]
                for doc, place, item in zip(docs[inside].tolist(), places[inside].tolist(), items[inside].tolist(), strict=True):
                    hits.setdefault(doc, []).append((place - int(before[doc]), item))
            for doc in range(len(bounds) - 1):
                yield self.matches(words[before[doc]:before[doc + 1]], hits[doc]) if doc in hits else []


def _item_runs(text: Column | str) -> Column:
    @F.arrow_udf("struct<run_words: int, runs: array<bigint>>")
    def runs_of(texts: pa.Array) -> pa.Array:
        found = [{"run_words": min(SHINGLE_WORDS, words), "runs": runs.view(np.int64)} for words, runs in _runs_of_each(texts)]
        return pa.array(found, pa.struct([("run_words", pa.int32()), ("runs", pa.list_(pa.int64()))]))

    return runs_of(text)


def rare_runs(items: DataFrame) -> DataFrame:
    """``item``, ``run_words`` and ``run``: so many of the rarest runs of each item that every similar window has one of them.

    ``items`` has a unique ``item``, ``run_words`` and ``runs``.
    """
    runs = items.select("item", "run_words", F.size("runs").alias("total"), F.explode("runs").alias("run"))
    uses = runs.groupBy("run").agg(F.count("*").alias("uses"))
    place = F.row_number().over(Window.partitionBy("item").orderBy("uses", "run"))
    needed = F.floor((1 - SIMILARITY) * F.col("total") + 1.001)  # the thousandth makes up for rounding
    return runs.join(uses, "run").withColumn("place", place).where(F.col("place") <= needed).select("item", "run_words", "run").distinct()


def _run_filter(runs: DataFrame) -> np.ndarray:
    """Bits of all values of ``run``, by their first bits; Spark builds it in pieces of 4 KB."""
    place = F.shiftrightunsigned("run", 64 - FILTER_BITS) + 1
    pieces = runs.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in pieces.toLocalIterator():
        bits[(r.piece - 1) * len(r.bits):r.piece * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return bits


def _runs_in_filter(bits: np.ndarray, sizes: list[int]):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch["text_key"])
            for first, last, data, bounds in text_slices(batch["text"]):
                data = lower_ascii(data)
                starts, ends, before = word_spans(data, bounds, LETTER_BYTES)
                words = word_hashes(data, starts, ends)
                for size in sizes:
                    runs = window_hashes(words, size)
                    place = runs >> np.uint64(64 - FILTER_BITS)
                    at = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                    docs = np.searchsorted(before, at, "right") - 1
                    inside = at + size <= before[docs + 1]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[first:last][docs[inside]]), pa.array(runs[at[inside]].view(np.int64))], ["text_key", "run"])

    return find


def possible_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``text_key`` (XXH64 of a text) and ``items``: all items that the text may contain; the table is stored.

    Texts that share a key share their possible items, which does no harm, as each is compared with the text later.
    """
    spark, path = docs.sparkSession, output_path(docs.sparkSession, "benchmark-items")
    (benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
     .withColumn("found", _item_runs("text")).select(F.monotonically_increasing_id().alias("item"), "item_id", "text", "found.*")
     .write.parquet(f"{path}/items"))
    items = spark.read.parquet(f"{path}/items")
    rare_runs(items).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    sizes = sorted(r.run_words for r in runs.select("run_words").distinct().collect())
    (docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
     .mapInArrow(_runs_in_filter(_run_filter(runs), sizes), "text_key long, run long").distinct()
     .join(runs, "run").select("text_key", "item").distinct()
     .join(items, "item").groupBy("text_key").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
     .write.parquet(f"{path}/possible"))
    return spark.read.parquet(f"{path}/possible")


def _matches_of(text: Column, items: Column, at_once: int) -> Column:
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array, items: pa.Array) -> pa.Array:
        listed = sorted({(i["item_id"], i["text"]) for i in items.flatten().to_pylist()}, key=lambda i: (i[0] is not None, i))
        names, out = [f.name for f in _MATCH.value_type], [[] for _ in texts]
        for k in range(0, len(listed), at_once):
            for own, found in zip(out, ItemIndex(listed[k:k + at_once]).search(texts), strict=True):
                own += [dict(zip(names, m, strict=True)) for m in found]
        return pa.array(out, _MATCH)

    return search(text, items)


@other_columns_aside
def find_leaks(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items that each text contains, empty for clean texts.

    Words are runs of letters and digits, capitals of A-Z counting as small
    letters.  ``benchmark`` has ``item_id`` and ``text``; rows repeated in it
    count once, and a null ``item_id`` is reported as null.  Null or wordless
    texts and items match nothing.  ``docs`` has ``doc_id`` and ``text`` and
    is read twice; an existing ``leaks`` column is replaced.
    """
    possible = possible_items(docs, benchmark)
    amount = possible.agg(F.sum(F.aggregate("items", F.lit(0).cast("long"), lambda n, item: n + F.octet_length(item["text"]) + 16))).first()[0] or 0
    joined = (docs.withColumn("text_key", F.xxhash64("text"))
              .join(possible.hint("broadcast" if amount <= BROADCAST_BYTES else "merge"), "text_key", "left"))
    text = F.when(F.col("items").isNotNull(), F.col("text"))  # other texts need not go to Python
    return joined.select(*docs.columns, _matches_of(text, F.col("items"), at_once).alias("leaks"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item, the place and the similarity."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_leaks(read_documents(spark, tables_dir), benchmark).select("doc_id", F.inline("leaks"))

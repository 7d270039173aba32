"""Passages that documents repeat: every window of consecutive words is hashed and traced to where it starts first.

Each task hashes all windows of its documents and keeps, per distinct hash,
the least document that has it; later documents of the same task are settled
on the spot.  What is left is packed by range of hash, so that each range can
be compared across tasks.  A document then gets the hashes of its windows that
start earlier elsewhere, and the repeated windows merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import mixed, other_columns_aside, read_documents, text_slices, whole_word_hashes, window_hashes, word_spans

WINDOW_WORDS = 20
#: Text bytes for each range of hashes that is compared at once.
RANGE_BYTES = 12_000_000
#: Windows a task gathers before it passes them on.
HELD_WINDOWS = 3_000_000

#: Hashes travel without their first byte, which the range mostly implies.
_KEPT_BYTES = 7
_KEPT = np.uint64((1 << 8 * _KEPT_BYTES) - 1)
_RESULT = pa.struct([("n_words", pa.int64()), ("removed", pa.list_(pa.struct([("first_word", pa.int64()), ("words", pa.int64())]))),
                     ("kept_text", pa.string())])


def _packed(hashes: np.ndarray) -> bytes:
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEPT_BYTES]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _KEPT_BYTES, 8), np.uint8)
    out[:, :_KEPT_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _KEPT_BYTES)
    return out.reshape(-1).view("<u8")


def _windows(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends, words before each text, and the places and hashes of all windows."""
    starts, ends, before = word_spans(data, bounds)
    hashes = window_hashes(whole_word_hashes(data, bounds), size)
    last = np.repeat(before[1:], np.diff(before))[:len(hashes)]
    places = np.flatnonzero(np.arange(len(hashes)) + size <= last)
    return starts, ends, before, places, hashes[places]


def _first_of_each(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the pairs by hash and document, where a new hash begins, and which pairs are later documents of their hash."""
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    later = docs > docs[np.flatnonzero(new)][np.cumsum(new) - 1] if len(docs) else new
    return order, new, later


_ROWS = "part int, settled boolean, docs binary, counts binary, hashes binary"


def _rows(part: np.ndarray, docs: np.ndarray, hashes: np.ndarray, settled: bool) -> Iterator[pa.RecordBatch]:
    """One packed row for each part that occurs: its documents, how many hashes each has, and these."""
    order = np.lexsort((docs, part))
    part, docs, hashes = part[order], docs[order], hashes[order]
    numbers, cuts = np.unique(part, return_index=True)
    rows = []
    for number, a, b in zip(numbers.tolist(), cuts.tolist(), np.append(cuts, len(part))[1:].tolist(), strict=True):
        own, counts = np.unique(docs[a:b], return_counts=True)
        rows.append((number, settled, np.diff(own, prepend=0).tobytes(), counts.astype("<u4").tobytes(), _packed(hashes[a:b])))
        if len(rows) == 50 or b == len(part):
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.bool_(), *[pa.binary()] * 3), strict=True)],
                                             ["part", "settled", "docs", "counts", "hashes"])
            rows = []


def _by_part(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Whether a part is settled, its documents and their hashes; the rows of a part come together."""
    now, docs, hashes = None, [], []
    for batch in batches:
        for *part, own, counts, data in zip(*(batch[c].to_pylist() for c in ("settled", "part", "docs", "counts", "hashes")), strict=True):
            if part != now and docs:
                yield now[0], np.concatenate(docs), np.concatenate(hashes)
                docs, hashes = [], []
            now = part
            docs.append(np.repeat(np.cumsum(np.frombuffer(own, np.int64)), np.frombuffer(counts, "<u4")))
            hashes.append(_unpacked(data))
    if docs:
        yield now[0], np.concatenate(docs), np.concatenate(hashes)


def _block(docs: np.ndarray, parts: int) -> np.ndarray:
    """The block of documents that each belongs to."""
    return (mixed(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _gather(ranges: int, size: int):
    def settle(hashes: list[np.ndarray], docs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, docs = np.concatenate(hashes), np.concatenate(docs)
        order, new, later = _first_of_each(hashes, docs)
        hashes, docs = hashes[order], docs[order]
        yield from _rows(_block(docs[later], ranges), docs[later], hashes[later], True)
        hashes, docs = hashes[new], docs[new]
        part = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        yield from _rows(part, docs, hashes, False)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, docs, held = [], [], 0
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            for first, last, data, bounds in text_slices(batch["text"]):
                _, _, before, places, found = _windows(data, bounds, size)
                hashes.append(found)
                docs.append(ids[first:last][np.searchsorted(before, places, "right") - 1])
                held += len(found)
                if held > HELD_WINDOWS:
                    yield from settle(hashes, docs)
                    hashes, docs, held = [], [], 0
        if held:
            yield from settle(hashes, docs)

    return gather


def _compare(blocks: int):
    """Windows that start earlier elsewhere, from the rows of each range of hashes, by block of documents."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for settled, docs, hashes in _by_part(batches):
            if settled:
                order = np.arange(len(docs))
            else:
                order, _, later = _first_of_each(hashes, docs)
                order = order[later]
            yield from _rows(_block(docs[order], blocks), docs[order], hashes[order], True)

    return compare


def _by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document and all its windows that start earlier elsewhere."""
    for _, docs, hashes in _by_part(batches):
        order = np.argsort(docs, kind="stable")
        own, at = np.unique(docs[order], return_index=True)
        data, cuts = _packed(hashes[order]), (_KEPT_BYTES * np.append(at, len(docs))).tolist()
        for k in range(0, len(own), 2_000):
            some = cuts[k:k + 2_001]
            yield pa.RecordBatch.from_arrays([pa.array(own[k:k + 2_000]), pa.array([data[a:b] for a, b in zip(some[:-1], some[1:], strict=True)], pa.binary())],
                                             ["_doc", "_earlier"])


def _remover(size: int):
    @F.arrow_udf("struct<n_words: bigint, removed: array<struct<first_word: bigint, words: bigint>>, kept_text: string>")
    def remove(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for first, last, data, bounds in text_slices(texts):
            starts, ends, before, places, hashes = _windows(data, bounds, size)
            owners = np.searchsorted(before, places, "right") - 1
            order = np.lexsort((places, hashes, owners))
            again = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1]))[:len(order)]
            repeated = np.zeros(len(places), bool)
            repeated[order[again]] = True
            cuts = np.searchsorted(places, before)
            for k, elsewhere in enumerate(earlier[first:last].to_pylist()):
                if elsewhere:
                    own = slice(cuts[k], cuts[k + 1])
                    repeated[own] |= np.isin(hashes[own] & _KEPT, _unpacked(elsewhere))
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, places[repeated], 1)
            np.add.at(cover, places[repeated] + size, -1)
            gone = np.cumsum(cover)[:-1] > 0
            for k, (a, b) in enumerate(zip(before[:-1], before[1:], strict=True)):
                words, own = data[bounds[k]:bounds[k + 1]].tobytes().split(), gone[a:b]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2) if b > a else np.zeros((0, 2), int)
                out.append({"n_words": int(b - a), "removed": [{"first_word": int(x), "words": int(y - x)} for x, y in edges],
                            "kept_text": b" ".join(compress(words, ~own) if len(edges) else words).decode()})
        return pa.array(out, _RESULT)

    return remove


@other_columns_aside
def remove_repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``removed`` and ``kept_text``, which replace columns of those names.

    A word goes if a window of ``size`` words covers it whose words also start
    earlier: in a document with a smaller ``doc_id`` or before in the same
    one.  Windows are judged on the input.  ``removed`` has the maximal runs
    of words that go; the kept words are joined by blanks.  Null texts have no
    words.  A null ``doc_id`` comes first; rows that repeat a ``doc_id``
    are not earlier than each other.
    """
    keyed = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    amount = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = amount // RANGE_BYTES + 1
    found = keyed.select(F.col("_doc").alias("doc_id"), "text").mapInArrow(_gather(parts, size), _ROWS)
    # Both kinds of rows take the same way; settled ones need no comparing.
    compared = found.repartition("settled", "part").sortWithinPartitions("settled", "part").mapInArrow(_compare(parts), _ROWS)
    earlier = (compared.repartition("part").sortWithinPartitions("part").mapInArrow(_by_document, "_doc long, _earlier binary"))
    return (keyed.join(earlier, "_doc", "left").withColumn("_found", _remover(size)("text", "_earlier")).select(*docs.columns, "_found.*"))


def repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    found = remove_repeated_windows(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["words"]).alias("n_removed"),
                        F.sha2("kept_text", 256).alias("kept_sha256"))

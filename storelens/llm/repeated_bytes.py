"""Long byte strings that occur more than once in a corpus.

Every string of the given length holds an anchor: the place in it where a hash
of 32 bytes is least.  Copies of a string have the same anchor, so strings can
only repeat around anchors that do.  The bytes around each repeated anchor are
laid side by side, anchor over anchor, and sorted as suffixes column by
column: each round reads one more byte of every text from a file of columns,
and updates their order and the prefixes that neighbours have in common.
Where neighbours share the full length, the string repeats.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.storage import ensure_checkpoint_dir

from .corpus import other_columns_aside, read_documents, span_hashes, text_slices

LENGTH = 400
ANCHOR_BYTES = 32
#: Surroundings that a task gathers, or sorts together, at once; a single anchor's always come together.
HELD = 30_000

_ANCHORS = pa.list_(pa.struct([("anchor", pa.int64()), ("n", pa.int64())]))
_SPOTS = "anchor long, doc long, place long, first int, last int, around binary"
_SPANS = "doc long, start long, end long"


def _anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all strings of ``length`` bytes inside the texts, and their hashes."""
    width = length - ANCHOR_BYTES + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), at, at + ANCHOR_BYTES)
    # The first of the least hashes: its place is in the lower half of the number.
    ranked = np.full(-(-len(hashes) // width) * width, np.iinfo(np.uint64).max)
    ranked[:len(hashes)] = hashes >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = np.arange(len(data) - length + 1)
    inside = starts + length <= np.repeat(bounds[1:], np.diff(bounds))[:len(starts)]
    starts = starts[inside]
    least = np.minimum(behind[starts], ahead[starts + width - 1]) & np.uint64(0xFFFFFFFF)
    places = np.unique(least).astype(np.int64)
    return places, hashes[places]


def _anchor_counts(length: int):
    @F.arrow_udf("array<struct<anchor: bigint, n: bigint>>")
    def count(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, bounds in text_slices(texts):
            places, hashes = _anchors(data, bounds, length)
            cuts = np.searchsorted(places, bounds)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                values, counts = np.unique(hashes[a:b].view(np.int64), return_counts=True)
                out.append([{"anchor": v, "n": n} for v, n in zip(values.tolist(), counts.tolist(), strict=True)])
        return pa.array(out, _ANCHORS)

    return count


def _surroundings(length: int):
    """Bytes around each repeated anchor, without those that are the same as others of the task; these have a null anchor."""
    before, after = length - ANCHOR_BYTES, length

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          ["anchor", "doc", "place", "first", "last", "around"])

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for table in batches:
            docs, shared = np.asarray(table["doc"]), table["anchors"]
            for first, last, data, bounds in text_slices(table["text"]):
                places, hashes = _anchors(data, bounds, length)
                owners = np.searchsorted(bounds, places, "right") - 1
                cuts = np.searchsorted(places, bounds)
                known = [np.isin(hashes[a:b].view(np.int64), np.asarray(shared[first + k].values))
                         for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                known = np.concatenate([*known, np.zeros(0, bool)])
                places, hashes, owners = places[known], hashes[known], owners[known]
                starts, ends = np.maximum(places - before, bounds[owners]), np.minimum(places + after, bounds[owners + 1])
                whole = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends) ^ (places - starts).astype(np.uint64)
                _, one, at, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                again = counts[at] > 1
                for k in np.flatnonzero(again).tolist():  # copies next to each other merge
                    own, start, end = int(owners[k]), int(starts[k] - bounds[owners[k]]), int(ends[k] - bounds[owners[k]])
                    if rows and rows[-1][0] is None and rows[-1][1] == docs[first + own] and rows[-1][2] <= start <= rows[-1][2] + rows[-1][4]:
                        rows[-1] = (None, rows[-1][1], rows[-1][2], 0, end - rows[-1][2], None)
                    else:
                        rows.append((None, int(docs[first + own]), start, 0, end - start, None))
                for k in one.tolist():
                    place, start, end = int(places[k]), int(starts[k]), int(ends[k])
                    low, high = start - (place - before), end - (place - before)
                    around = bytes(low) + data[start:end].tobytes() + bytes(before + after - high)
                    rows.append((int(hashes[k].view(np.int64)), int(docs[first + owners[k]]), place - int(bounds[owners[k]]), low, high, around))
                    if len(rows) >= 2_000:
                        yield batch(rows)
                        rows = []
        if rows:
            yield batch(rows)

    return gather


def shared_ranges(groups: np.ndarray, first: np.ndarray, last: np.ndarray, columns: Iterable[np.ndarray], width: int,
                  length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each text the columns covered by strings of ``length`` that another text of its group has in the same columns.

    ``groups`` must ascend.  ``columns`` gives one byte of every text at a
    time, the last of ``width`` columns first; a text has bytes from column
    ``first`` to before ``last``.  Texts without such strings get an empty range.
    """
    order, common = np.arange(len(groups)), np.zeros(len(groups), np.int32)
    start, end = np.full(len(groups), width), np.zeros(len(groups), np.int64)
    for column, symbols in zip(range(width - 1, -1, -1), columns, strict=True):
        keys = groups[order] * 256 + symbols[order]
        moved = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[moved[1:]] == keys[moved[:-1]]) + 1
        low, high = moved[same - 1] + 1, moved[same]  # texts between two neighbours were sorted away
        least = common[high]
        apart = np.flatnonzero(high > low)
        if len(apart):
            pairs = np.stack([low[apart], high[apart] + 1], axis=1).reshape(-1)
            least[apart] = np.minimum.reduceat(np.append(common, 0), pairs)[::2]
        order, common = order[moved], np.zeros(len(groups), np.int32)
        common[same] = least + 1
        if column + length <= width:
            alike = np.cumsum(common < length) - 1
            whole = (first[order] <= column) & (column + length <= last[order])
            found = order[whole & (np.bincount(alike, whole)[alike] > 1)]
            start[found] = column
            end[found] = np.maximum(end[found], column + length)
    return start, end


def _sort(length: int):
    before, width = length - ANCHOR_BYTES, 2 * length - ANCHOR_BYTES

    def spans(docs: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc": docs, "start": start.astype(np.int64), "end": end.astype(np.int64)})

    def flush(rows: list[tuple[np.ndarray, ...]], file) -> Iterator[pa.RecordBatch]:
        anchors, docs, places, first, last = (np.concatenate(x) for x in zip(*rows, strict=True))
        groups = np.cumsum(np.append(False, anchors[1:] != anchors[:-1])).astype(np.int64)
        file.flush()
        texts = np.memmap(file, np.uint8, "r", shape=(len(docs), width))
        with tempfile.TemporaryFile() as other:
            by_column = np.memmap(other, np.uint8, "w+", shape=(width, len(docs)))
            for at in range(0, len(docs), 4096):
                by_column[:, at:at + 4096] = texts[at:at + 4096, ::-1].T
            start, end = shared_ranges(groups, first, last, by_column, width, length)
            del by_column
        del texts
        found = np.flatnonzero(end > 0)
        yield spans(docs[found], places[found] - before + start[found], places[found] - before + end[found])

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, latest, file = [], 0, None, tempfile.TemporaryFile()
        for batch in batches:
            settled = batch.filter(batch["anchor"].is_null())
            if len(settled):
                start = np.asarray(settled["place"])
                yield spans(np.asarray(settled["doc"]), start, start + np.asarray(settled["last"]))
            batch = batch.filter(batch["anchor"].is_valid())
            while len(batch):
                anchors = np.asarray(batch["anchor"])
                if held >= HELD and anchors[0] != latest:
                    yield from flush(rows, file)
                    file.close()
                    rows, held, file = [], 0, tempfile.TemporaryFile()
                changes = np.flatnonzero(anchors != (latest if held >= HELD else anchors[-1]))
                cut = int(changes[0]) if held >= HELD and len(changes) else len(batch)
                part = batch.slice(0, cut)
                rows.append(tuple(np.asarray(part[c]) for c in ("anchor", "doc", "place", "first", "last")))
                file.writelines(part["around"].to_pylist())
                held, latest, batch = held + cut, anchors[cut - 1], batch.slice(cut)
        if rows:
            yield from flush(rows, file)
        file.close()

    return sort


_RESULT = pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def _remover():
    @F.arrow_udf("struct<n_bytes: bigint, removed: array<struct<start: bigint, end: bigint>>, kept: binary>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.fill_null("").cast(pa.binary()), spans, strict=True):
            text, merged, at = text.as_py(), [], 0
            for span in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            kept = []
            for start, end in merged:
                kept.append(text[at:start])
                at = end
            out.append({"n_bytes": len(text), "removed": [{"start": a, "end": b} for a, b in merged], "kept": b"".join([*kept, text[at:]])})
        return pa.array(out, _RESULT)

    return remove


@other_columns_aside
def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``removed`` and ``kept``, which replace columns of those names.

    A UTF-8 byte goes if a string of ``length`` bytes covers it that also
    starts anywhere else, in the same text included.  Strings are judged on
    the input and never cross texts.  ``removed`` has the maximal runs of
    bytes that go, ``kept`` the other bytes.  Null texts have no bytes.
    Rows are told apart by their order, so ``docs`` must give it anew on every
    read, as stored tables do; a ``doc_id`` may repeat.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.withColumn("_doc", F.monotonically_increasing_id())
    anchors = keyed.select("_doc", F.explode(_anchor_counts(length)("text")).alias("a")).select("_doc", "a.*").checkpoint()
    repeated = anchors.groupBy("anchor").agg(F.sum("n").alias("all")).where("all > 1").select("anchor")
    shared = anchors.join(repeated, "anchor").groupBy("_doc").agg(F.collect_list("anchor").alias("anchors"))
    spots = (keyed.select("_doc", "text").join(shared, "_doc").select(F.col("_doc").alias("doc"), "text", "anchors")
             .mapInArrow(_surroundings(length), _SPOTS))
    spans = (spots.repartition(F.coalesce("anchor", "doc")).sortWithinPartitions("anchor").mapInArrow(_sort(length), _SPANS)
             .groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    # Joined to the texts alone, as above, so that one shuffle of them serves both joins.
    rest = keyed.drop("text")
    return (keyed.select("_doc", "text").join(spans, "_doc", "left").join(rest, "_doc")
            .withColumn("_found", _remover()("text", "_spans")).select(*docs.columns, "_found.*"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, how many repeat elsewhere and in how many runs, and a digest of the rest."""
    found = remove_repeated_bytes(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Token ids of documents in packed binary blocks.

Documents are tokenized in ascending ``doc_id`` order and their ids, each
document followed by an end id, are stored in blocks of 512.  A block keeps
its least id, subtracts it, and packs the differences at the width that holds
98 % of them; the few larger ones go to exception lists of position and value.
A segment row holds a few thousand blocks, the byte at which each starts, and
the documents it covers, so one document can be read without the others.  The
segments are the rows of a Parquet folder, which any Spark store can hold.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.storage import output_path

from .corpus import read_documents

BLOCK = 512
LANES = 8  # a block is packed as 8 interleaved runs of 64 values
#: Share of a block's values that its packing width holds.
PACKED_SHARE = 0.98
#: Ids after which a segment ends; a document is never cut.
SEGMENT_IDS = 1 << 20
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 1_200_000

#: Latin letters, then perhaps signs, after a line end or none: byte-level splitting cuts such a word between these only.
LETTERS_AND_SIGNS = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
#: The characters by which byte-level models know bytes: printable ones stand for themselves, the others follow byte 255.
_PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))
BYTE_SIGNS = dict(zip((*_PRINTABLE, *(b for b in range(256) if b not in _PRINTABLE)), (*_PRINTABLE, *range(256, 324)), strict=True))

SEGMENT = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
           "bases array<int>, widths binary, starts array<long>, packed binary, "
           "exception_blocks array<int>, exceptions binary")

_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Ids of whole texts by the tokenizers library, each distinct word encoded once.

    Byte-level splitting always cuts between a word and the single blank or
    line end after it, so those words can be encoded apart.  Words of letters
    and signs go to the library's model without its search for places to
    split.  Texts with two white spaces in a row or the string of an added
    token, and tokenizers that split otherwise, are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        known = json.loads(definition)
        split = known.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not known.get("normalizer"))
        self.added = [t["content"] for t in known.get("added_tokens", [])]
        self.line_end = self._whole("\n")
        self.by_word = self.by_word and len(self.line_end) == 4
        self.ids: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        self.signs: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a string that is never split."""
        known = piece.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [t.id for t in self.model.tokenize(known)]).tobytes()

    def _letters_and_signs(self, line_end: str, letters: str, signs: str) -> bytes:
        """Ids of a word with the line end, or else the blank, before it."""
        if signs not in self.signs:
            self.signs[signs] = self._piece(signs)
        known = signs and self.ids.get(line_end + letters)
        return (known or (self.line_end + self._piece(letters) if line_end else self._piece(f" {letters}"))) + self.signs[signs]

    def _learn(self, words: list[str]) -> None:
        """Encode each word with the blank before it; one that starts with a line end has none.

        A word that is empty or begins or ends with white space gets no ids: its text has two white spaces in a row.
        """
        split = [(w, LETTERS_AND_SIGNS.fullmatch(w)) for w in words]
        self.ids.update((w, self._letters_and_signs(*found.groups())) for w, found in split if found)
        words = [w for w, found in split if not found]
        cores = [w[w[:1] == "\n":] for w in words]
        apart = [w for w, c in zip(words, cores, strict=True) if c and not (c[0].isspace() or c[-1].isspace())]
        self.ids.update(dict.fromkeys(words))
        whole = self.tokenizer.encode_batch_fast([w if w[0] == "\n" else f" {w}" for w in apart], add_special_tokens=False)
        self.ids.update((w, array("I", e.ids).tobytes()) for w, e in zip(apart, whole, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self.by_word:
            return [self._whole(t) for t in texts]
        split = [f"\n{t}".replace("\n", " \n")[1:].split(" ") for t in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
            self.signs = {"": b""}
        if new := set().union(*split) - self.ids.keys():
            self._learn(list(new))
        return [not any(a in t for a in self.added) and self._joined(words) or self._whole(t) for t, words in zip(texts, split, strict=True)]

    def _joined(self, words: list[str]) -> bytes | None:
        try:
            return b"".join(map(self.ids.__getitem__, words))[4:]  # without the line end put before the text
        except TypeError:  # a word without ids
            return None


def _encoder(definition: str) -> WordEncoder:
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def pack(ids: np.ndarray) -> dict[str, object]:
    """Blocks of ids: least ids, widths, where each starts in the packed bytes, and exceptions."""
    n = -(-len(ids) // BLOCK)
    blocks = np.empty(n * BLOCK, np.uint32)
    blocks[:len(ids)] = ids
    blocks[len(ids):] = ids[-1:]
    blocks = blocks.reshape(n, BLOCK)
    bases = blocks.min(axis=1)
    blocks = blocks - bases[:, None]
    rank = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    held = np.partition(blocks, rank, axis=1)[:, rank]
    widths = np.ceil(np.log2(held + 1.0)).astype(np.uint8)
    large = blocks >> np.minimum(widths, 31)[:, None] > 0
    large[widths == 32] = False
    row, column = np.nonzero(large)
    exceptions = np.stack([column.astype("<u4"), blocks[row, column]], axis=1).astype("<u4")
    blocks[row, column] = 0
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()) // 8, "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        values = np.ascontiguousarray(blocks[mine].reshape(-1, 64, LANES).transpose(1, 0, 2)).astype(np.uint64)
        words = np.zeros((width, len(mine), LANES), np.uint64)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            words[word] |= values[i] << np.uint64(shift)
            if shift + width > 64:
                words[word + 1] |= values[i] >> np.uint64(64 - shift)
        at = (starts[mine] // 8)[:, None] + np.arange(width * LANES)
        out[at] = words.transpose(1, 0, 2).reshape(len(mine), -1)
    return {"bases": bases.view(np.int32), "widths": widths.tobytes(), "starts": starts, "packed": out.tobytes(),
            "exception_blocks": row.astype(np.int32), "exceptions": exceptions.tobytes()}


def unpack(bases: np.ndarray, widths: bytes, starts: np.ndarray, packed: bytes,
           exception_blocks: np.ndarray, exceptions: bytes) -> np.ndarray:
    """The ids of whole blocks."""
    widths, data = np.frombuffer(widths, np.uint8), np.frombuffer(packed, "<u8")
    blocks = np.zeros((len(widths), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        mine = np.flatnonzero(widths == width)
        at = (starts[mine] // 8)[:, None] + np.arange(width * LANES)
        words = np.ascontiguousarray(data[at].reshape(len(mine), width, LANES).transpose(1, 0, 2))
        values = np.empty((64, len(mine), LANES), np.uint32)
        mask = np.uint64((1 << width) - 1)
        for i in range(64):
            word, shift = divmod(i * width, 64)
            value = words[word] >> np.uint64(shift)
            if shift + width > 64:
                value = value | (words[word + 1] << np.uint64(64 - shift))
            values[i] = value & mask
        blocks[mine] = values.transpose(1, 0, 2).reshape(len(mine), BLOCK)
    late = np.frombuffer(exceptions, "<u4").reshape(-1, 2)
    blocks[exception_blocks, late[:, 0]] = late[:, 1]
    return (blocks + bases.view(np.uint32)[:, None]).reshape(-1)


def _segments(definition: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def segment(part: int, number: int, docs: list, ids: list[bytes]) -> pa.RecordBatch:
        packed = pack(np.frombuffer(b"".join(ids), "<u4"))
        sizes = [len(x) // 4 for x in ids]
        row = {"part": part, "segment": number, "n_tokens": sum(sizes), "doc_ids": docs, "doc_tokens": sizes} | packed
        schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                            ("bases", pa.list_(pa.int32())), ("widths", pa.binary()), ("starts", pa.list_(pa.int64())),
                            ("packed", pa.binary()), ("exception_blocks", pa.list_(pa.int32())), ("exceptions", pa.binary())])
        return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        number, docs, ids, held = 0, [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                for doc, own in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist()), strict=True):
                    docs.append(doc)
                    ids.append(own + end)
                    held += len(own) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield segment(part, number, docs, ids)
                        number, docs, ids, held = number + 1, [], [], 0
        if docs:
            yield segment(part, number, docs, ids)

    return write


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Tokenize whole texts in ascending ``doc_id`` order into the segment folder ``path``.

    Null texts count as empty and give the end id alone.  A null ``doc_id``
    comes first; rows that repeat a ``doc_id`` follow in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(_segments(definition, end_id), SEGMENT)
     .write.option("compression", "none").parquet(path))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(len(batch)):
            row = {name: batch[name][at] for name in batch.schema.names}
            flat = {n: np.asarray(row[n].values) for n in ("bases", "starts", "exception_blocks")}
            ids = unpack(**flat, **{n: row[n].as_py() for n in ("widths", "packed", "exceptions")})
            sizes = np.asarray(row["doc_tokens"].values)
            ends = np.cumsum(sizes)
            data = ids[:ends[-1]].astype("<u4", copy=False).tobytes()
            starts = ends - sizes
            for a in range(0, len(sizes), 1000):
                b = min(a + 1000, len(sizes))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values[a:b], "start": pa.array(starts[a:b] + row["first"].as_py()),
                    "n_tokens": pa.array(sizes[a:b]),
                    "ids": pa.array([data[4 * s:4 * e] for s, e in zip(starts[a:b], ends[a:b], strict=True)], pa.binary())})


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers with the end id.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row per written part is small enough for one running total.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("own"))
             .select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before_part")))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (segments.select("part", "segment", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("in_part"))
              .join(parts, "part").select("part", "segment", (F.col("before_part") + F.col("in_part")).alias("first")))
    return (segments.join(firsts, ["part", "segment"])
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_blocks(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token blocks, read them back, and give each document's place and checksum."""
    path = output_path(spark, "token_blocks")
    write_token_blocks(read_documents(spark, tables_dir), path,
                       tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (read_token_blocks(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))

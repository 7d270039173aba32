"""SentencePiece ids and decoded texts of documents, with the source bytes of every piece.

A text is normalised by the model's compiled character map: at each place the
longest mapped prefix is replaced, and every normalised byte remembers the
source bytes it came from.  The pieces of the normalised text then project to
spans of the original text.  Ids and decoded texts come from the
sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import other_columns_aside, read_documents

BLANK = "▁"
#: Words whose ids a task remembers.
REMEMBERED_WORDS = 400_000

_CODECS: dict[bytes, PieceCodec] = {}


class CharacterMap:
    """A compiled character map: a double-array trie of source prefixes and their replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _step(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``data[at:]`` and what replaces it."""
        found, node = None, self._step(self.units[0]) if self.units else 0
        for i in range(at, len(data) if self.units else at):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._step(unit)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start:self.replacements.index(0, start)]
        return found


class PieceCodec:
    """Encodes and decodes whole texts as the library does, and tells which source bytes each piece covers."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        self.processor = SentencePieceProcessor(model_proto=model)
        known = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = known.normalizer_spec
        self.adds_blank, self.trims, self.escapes = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.blank_last = known.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.bytewise = np.array([p.type == 6 for p in known.pieces])
        #: Normalised bytes of each piece.
        self.sizes = np.where(self.bytewise, 1, [len(p.piece.encode()) for p in known.pieces])
        # No piece runs on from a letter to a blank or over a line end, so words can be encoded apart.
        inner = re.compile(f"[^{BLANK}]{BLANK}|\n")
        self.by_word = (known.trainer_spec.model_type == 2 and known.trainer_spec.byte_fallback
                        and self.adds_blank and self.escapes and not (self.map.units or self.trims or self.blank_last)
                        and not any(inner.search(p.piece) or p.type == 4 for p in known.pieces))
        spec.add_dummy_prefix = False
        self.plain = SentencePieceProcessor(model_proto=known.SerializeToString())
        self.ids: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; where the model allows it, each distinct word is encoded once."""
        if not self.by_word:
            return [np.array(ids, np.int32) for ids in self.processor.encode(texts, num_threads=1)]
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
        if new := list(set().union(*split) - self.ids.keys()):
            whole = self.plain.encode([w if w[:1] == "\n" else f" {w}" for w in new], num_threads=1)
            self.ids.update((w, array("i", ids).tobytes() if w else None) for w, ids in zip(new, whole, strict=True))
        return [self._joined(words, t) for t, words in zip(texts, split, strict=True)]

    def _joined(self, words: list[str], text: str) -> np.ndarray:
        if BLANK in text:  # it can form one piece with the blank after it
            return np.array(self.processor.encode(text), np.int32)
        try:
            return np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.int32)
        except TypeError:  # an empty word: blanks that stand together, at an end or before a line end
            return np.array(self.processor.encode(text), np.int32)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it, and where in the source each of its bytes begins; the source's end comes last."""
        data, out, starts, at = text.encode(), bytearray(), [], 0
        blank = BLANK.encode() if self.escapes else b" "
        if data and not (self.map.units or self.trims):  # no prefix is mapped, so all bytes but blanks stay, in one run
            origins = np.repeat(np.arange(len(data)), np.where(np.frombuffer(data, np.uint8) == 32, len(blank), 1))
            first, last = (blank * (self.adds_blank and own) for own in (not self.blank_last, self.blank_last))
            return (first + data.replace(b" ", blank) + last,
                    np.concatenate([np.zeros(len(first), int), origins, np.full(len(last) + 1, len(data))]))

        def put(piece: bytes, start: int) -> None:
            out.extend(piece)
            starts.extend([start] * len(piece))

        parts = []
        while at < len(data):
            width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            length, piece = self.map.longest(data, at) or (width, data[at:at + width])
            parts.append((piece, at))
            at += length
        end = len(data)
        if self.trims:
            while parts and parts[0][0] in (b" ", b""):
                parts.pop(0)
            while parts and not parts[-1][0].strip(b" "):
                end = parts.pop()[1]
        if parts and self.adds_blank and not self.blank_last:
            put(blank, parts[0][1])
        after_blank = self.trims
        for piece, start in parts:
            piece = piece.lstrip(b" ") if after_blank and self.trims else piece
            if piece:
                put(piece.replace(b" ", blank), start)
                after_blank = piece.endswith(b" ")
        if parts and self.adds_blank and self.blank_last:
            put(blank, end)
        return bytes(out), np.array([*starts, end])

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First source byte of each piece and the one after its last."""
        _, starts = self.normalise(text)
        sizes = self.sizes[ids]
        if self.processor.unk_id() in ids:  # such a piece is as long as what it stands for
            pieces = self.processor.encode(text, out_type=str)
            sizes = np.array([1 if self.bytewise[i] else len(p.encode()) for i, p in zip(ids, pieces, strict=True)])
        ends = np.cumsum(sizes)
        return starts[ends - sizes], starts[ends]


def _codec(model: bytes) -> PieceCodec:
    if model not in _CODECS:
        _CODECS.clear()
        _CODECS[model] = PieceCodec(model)
    return _CODECS[model]


def _by_text(model_file: str, schema: str, row):
    """A column function that applies ``row(codec, text, ids)`` to every text."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        codec, out = _codec(model), []
        for at in range(0, len(texts), 500):
            some = texts.slice(at, 500).fill_null("").to_pylist()
            out += [row(codec, t, ids) for t, ids in zip(some, codec.encode(some), strict=True)]
        return pa.array(out, _types(schema))

    return apply


def _types(schema: str) -> pa.DataType:
    kinds = {"long": pa.int64(), "string": pa.string(), "ints": pa.list_(pa.int32()), "longs": pa.list_(pa.int64())}
    fields = [x.strip().split(": ") for x in schema.removeprefix("struct<").removesuffix(">").split(", ")]
    return pa.struct([(n, kinds[{"array<int>": "ints", "array<long>": "longs"}.get(k, k)]) for n, k in fields])


def _pieces(codec: PieceCodec, text: str, ids: np.ndarray) -> dict[str, object]:
    starts, ends = codec.spans(text, ids)
    return {"ids": ids, "starts": starts, "ends": ends, "decoded": codec.processor.decode(ids.tolist())}


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``pieces``: the ``ids`` of the text, the source bytes from ``starts`` to ``ends`` of each, ``decoded``.

    Null texts count as empty and have no ids.  An existing ``pieces`` column is replaced.
    """
    encode = _by_text(model_file, "struct<ids: array<int>, starts: array<long>, ends: array<long>, decoded: string>", _pieces)
    return docs.withColumn("pieces", encode("text"))


def _digest(codec: PieceCodec, text: str, ids: np.ndarray) -> dict[str, object]:
    _, ends = codec.spans(text, ids)
    ids = ids.tolist()
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return {"n_tokens": len(ids), "ids_sha256": sha(",".join(map(str, ids))),
            "decoded_sha256": sha(codec.processor.decode(ids)), "covered_bytes": int(ends[-1]) if len(ends) else 0}


@other_columns_aside
def digest_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with counts and digests of what :func:`encode_pieces` gives, without moving ids out of the tasks.

    ``covered_bytes`` is where the last piece's source span ends.
    """
    digest = _by_text(model_file, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, covered_bytes: long>", _digest)
    return docs.withColumn("_digest", digest("text")).select(*docs.columns, "_digest.*")


def piece_model(file: str | None = None) -> str:
    """``file``, or the 32k piece model in the folder that ``TOKENIZER_DIR`` names."""
    return file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentencepieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of the ids and the decoded text of every document."""
    return digest_pieces(read_documents(spark, tables_dir), piece_model(model_file)).drop("text")

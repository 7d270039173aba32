"""Reading documents, and their whole texts as flat byte arrays for numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.storage import ensure_checkpoint_dir

#: Bytes of text worked on at once; numpy needs about 40 times as much for its arrays.
SLICE_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_WINDOW_MULTIPLIER = 0xD6E8FEB86659FD93


def read_documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``columns`` of the documents table, ``doc_id`` and ``text`` unless named."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns or ("doc_id", "text"))


def other_columns_aside(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give ``operator`` only ``doc_id``, ``text`` and one column with all others, so that no name of its own can clash.

    The others come back unchanged, but for those that share the name of a result.
    """
    @wraps(operator)
    def with_others(docs: DataFrame, *args, **kwargs) -> DataFrame:
        own, others = ("doc_id", "text"), [c for c in docs.columns if c not in ("doc_id", "text")]
        found = operator(docs.select(*own, F.struct(*others).alias("_others")) if others else docs, *args, **kwargs)
        new = [c for c in found.columns if c not in (*own, "_others")]
        return found.select(*(c if c in own else F.col("_others").getField(c).alias(c) for c in docs.columns if c not in new), *new)

    return with_others


def fold(name: str, parts: int) -> Column:
    """Remainder of the CRC-32 of a column, written as text, by ``parts``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(name).cast("string").cast("binary")) % parts, F.lit(0))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` joined with the ``label`` of each ``doc_id``, as an inner join does, with every text left where it is read.

    ``docs`` must be read from files.  Only numbers are joined; every task then
    gets one bit per document and label, by file and place in the file.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.col("_metadata.row_index") + 1
    placed = docs.withColumns({"_file": F.col("_metadata.file_path"), "_bucket": F.bitmap_bucket_number(row), "_bit": F.bitmap_bit_position(row)})
    copies = labels.groupBy("doc_id", "label").agg(F.count("*").cast("int").alias("_copies"))
    # A bitmap has 4 kB; what follows its last bit is cut off, as files may be small.
    used = F.floor(F.max("_bit") / 8).cast("int") + 1
    marks = (placed.select("doc_id", "_file", "_bucket", "_bit").join(copies, "doc_id").groupBy("_file", "_bucket", "label", "_copies")
             .agg(F.substring(F.bitmap_construct_agg("_bit"), F.lit(1), used).alias("_marks")).checkpoint())
    byte = F.conv(F.hex(F.substring("_marks", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return (placed.join(F.broadcast(marks), ["_file", "_bucket"]).where(marked)
            .select(*docs.columns, F.explode(F.array_repeat("label", F.col("_copies"))).alias("label")))


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: first row, row after the last, their bytes, and where each starts and ends.

    Null texts count as empty.  A text longer than ``most`` bytes makes a run of its own.
    """
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, end, data[bounds[at]:bounds[end]], bounds[at:end + 1] - bounds[at]
        at = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def training_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """All labelled rows, or about ``rows`` of them by the hash of their ``doc_id``.

    The choice depends on ``doc_id`` alone, so Spark makes it before any text moves.
    """
    total = labelled.count()
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit((1 << 20) * rows // max(rows, total)))


def one_after_another(features: DataFrame) -> DataFrame:
    """A sample's rows in one task, in an order that does not change between runs."""
    return features.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "features")


#: Bytes of words: all but blank and tab to carriage return.
WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
#: Bytes of letters and digits, with all of those beyond ASCII.
LETTER_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_spans(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes that stays in one text, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a text's end also ends its last word
    glued = cuts[inside[cuts] & inside[cuts + 1]]
    starts[glued] = ends[glued] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of ``values[start:end]`` for each span, from one running sum."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * _powers(n, base), out=sums[1:])
    back = _powers(n + 1, pow(base, -1, 1 << 64))
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word's bytes."""
    return span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)


def whole_word_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keyed 64-bit hash of every word of each text, in order.

    Regular strings can be made to share a polynomial hash; here no two words do but by chance.
    """
    from pandas.util import hash_array  # here, so that tasks without words don't load pandas
    words = [w for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True) for w in data[a:b].tobytes().split()]
    return hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, runs over a text's end included."""
    at = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, at, at + size, _WINDOW_MULTIPLIER)


def document_features(codes: np.ndarray, before: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of each document, cut to ``bits`` bits, and the number of them before each document.

    ``before`` has the number of codes before each document, and their total at the end.
    """
    docs = np.repeat(np.arange(len(before) - 1, dtype=np.uint64), np.diff(before))
    keys = np.sort((docs << np.uint64(bits)) | (codes & np.uint64((1 << bits) - 1)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(before), dtype=np.uint64) << np.uint64(bits))
    return (keys & np.uint64((1 << bits) - 1)).astype(np.uint32), starts

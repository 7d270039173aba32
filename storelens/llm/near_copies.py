"""Near copies of documents: SimHash fingerprints that differ in a few bits.

To find all fingerprints within a distance, each is cut into so few segments
that one segment of any close pair differs in one bit at most.  Every segment
is listed once as it is and once for each bit left out; close pairs share one
of these keys, so one equality join finds them, and the whole fingerprints
are then compared.  A fingerprint has at most 2,080 others within two bits,
however many documents there are, and equal fingerprints join only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from storelens.sources.storage import ensure_checkpoint_dir

from .components import components
from .corpus import read_documents

SHINGLE_WORDS = 3
DISTANCE = 2


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: each bit is set in over half the hashes of the text's word runs.

    ASCII capitals count as small letters.  A text of fewer words is one run;
    one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = np.append(0, ends[:len(words) - size]).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)], np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of whole texts as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf(LongType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return prints(text)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def close_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """All pairs ``a``, ``b`` of different values of ``fingerprint`` that differ in at most ``distance`` bits; some come twice."""
    parts = distance // 2 + 1
    cuts = [64 * i // parts for i in range(parts + 1)]
    keys = [(mask & ~bit, bit) for low, high in zip(cuts, cuts[1:]) for mask in [(1 << high) - (1 << low)]
            for bit in [0, *(1 << i for i in range(low, high))]]
    listed = F.array(*(F.struct(F.lit(i).alias("key"), F.lit(_signed(mask)).alias("mask"), F.lit(_signed(bit)).alias("bit"))
                       for i, (mask, bit) in enumerate(keys)))
    # A pair that differs in the bit left out has it clear on one side and set on the other.
    variants = (prints.select("fingerprint", F.explode(listed).alias("k"))
                .select("fingerprint", "k.key", F.col("fingerprint").bitwiseAND(F.col("k.mask")).alias("rest"),
                        F.col("k.bit").alias("bit"), F.col("fingerprint").bitwiseAND(F.col("k.bit")).alias("own")))
    left = variants.where("own = 0").select("key", "rest", "bit", F.col("fingerprint").alias("a"))
    right = variants.where("bit = 0 or own <> 0").select("key", "rest", F.col("fingerprint").alias("b"))
    return (left.join(right, ["key", "rest"])
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).where("bit <> 0 or a < b").select("a", "b"))


def group_near_copies(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with ``component_id``: the least ``doc_id`` reached over links between near copies, the row's own included.

    ``docs`` has ``doc_id`` and ``fingerprint``; it is read several times, so
    store it first.  Other columns are carried along; an existing
    ``component_id`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(close_pairs(prints, distance)).select(F.col("node").alias("fingerprint"), "root")
    known = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = known.groupBy("root").agg(F.min("first").alias("component_id"))
    named = known.join(groups, "root").select("fingerprint", "component_id")
    return docs.drop("component_id").join(named, "fingerprint").select(*(c for c in docs.columns if c != "component_id"), "component_id")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    ensure_checkpoint_dir(spark)
    prints = read_documents(spark, tables_dir).select("doc_id", fingerprint("text").alias("fingerprint")).checkpoint()
    return group_near_copies(prints).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

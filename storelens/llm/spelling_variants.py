"""Groups spellings of the same word: rare words one edit away from a much more frequent one.

A word's letters, as a multiset, are a binary vector with one place for each
occurrence of each letter.  One inserted, deleted or replaced letter changes at
most two places.  The places are dealt into a few parts; for any two vectors
that close, all parts but two are equal.  Every vector is therefore listed once
for each choice of parts to leave out, an equality join on these signatures
finds all close vectors, and their words are compared letter by letter.

Anagrams share one vector and are never one edit apart, so distinct vectors are
joined, not words.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log, log2
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from storelens.sources.storage import ensure_checkpoint_dir

#: Letters of words: ASCII and Latin-1.
LETTERS = r"[A-Za-z\x{C0}-\x{FF}]"
SHORTEST, LEAST = 6, 5
#: A form is at least so many times as frequent as its variant.
FACTOR = 5
#: Parts of a vector.  With more parts a signature covers more of the vector, but there are more signatures.
PARTS, CHANGED = 6, 2


def vector_signatures(letters: str, parts: int = PARTS) -> list[int]:
    """One number for each choice of ``CHANGED`` parts left out; ``letters`` are those of a word, sorted."""
    sums, before, times = [0] * parts, "", 0
    for letter in letters:
        times = times + 1 if letter == before else 0
        before = letter
        sums[(ord(letter) + 3 * times) % parts] += ((ord(letter) << 20) + times + 1) * 0x9E3779B97F4A7C15
    return [hash((number, *(sums[p] for p in kept))) for number, kept in enumerate(combinations(range(parts), parts - CHANGED))]


@F.arrow_udf(ArrayType(LongType()))
def _signatures(letters: pa.Array) -> pa.Array:
    return pa.array([vector_signatures(w) for w in letters.to_pylist()], pa.list_(pa.int64()))


def word_counts(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` with enough letters and occurrences; only A-Z become small letters."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))).alias("run"))
    return (runs.groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of ``word`` that differ by one inserted, deleted or replaced letter, with their ``n``; each pair once."""
    known = words.select("word", "n", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters"))
    signed = known.select("letters").distinct().select("letters", F.explode(_signatures("letters")).alias("signature"))
    left, right = (signed.select("signature", F.col("letters").alias(side)) for side in ("left", "right"))
    close = left.join(right, "signature").where("left < right and abs(length(left) - length(right)) < 2").select("left", "right").distinct()
    a, b = (known.select(F.col("letters").alias(side), F.col("word").alias(name), F.col("n").alias(f"{name}_n")) for side, name in (("left", "a"), ("right", "b")))
    return close.join(a, "left").join(b, "right").where(F.levenshtein("a", "b", 1) == 1).select("a", "b", "a_n", "b_n")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST, factor: int = FACTOR) -> DataFrame:
    """One row per word of ``text``: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word one edit away, the first in code-point
    order among equals, if it is ``factor`` times as frequent; else NULL.
    ``root`` follows forms to the last; a word without form is its own.  NULL
    texts have no words.  All counts cover all rows, repeated ones included.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, shortest, least).checkpoint()
    pairs = near_words(words)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = F.col("best.near_n") >= factor * F.col("n")
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                     F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, F.col("best.near_n")).alias("form_n"))).checkpoint()
    # Every step to a form multiplies the count, so chains are short; each round doubles the steps taken.
    steps = log((words.agg(F.max("n")).first()[0] or 1) / least, factor) if factor > 1 else 64
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return (found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
            .select("word", "form", "root", "n", "n_near", "form_n"))

"""Credentials in documents, and whose they are.

Patterns alone cannot tell a leaked key from one that every tutorial prints.
The digests of all candidate values are therefore counted over the corpus: a
value that several owners have is a copied example, a value of one owner is
likely a live credential.  That also finds what no pattern can be sure of: a
long token, or a password that its owner repeats without the word beside it.
Everything runs as DataFrame functions, and only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .corpus import read_documents

#: Kinds of findings, in order: pattern, group that holds the value, and what makes a match count.
#: Whole runs are matched first and judged then, so that a short one never hides the start of another.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, "length(value) >= 8"),
    "access": (r"AKIA[A-Z0-9]+", 0, "length(value) >= 16"),
    "hex": (r"[0-9a-f]{32,}+", 0, "true"),
    # A candidate by its looks, which counts only if one owner has it.
    "bare": (r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+", 0, "value rlike '[0-9]' and value rlike '[A-Za-z]'"),
}
#: Kinds that are reported whoever has them.
CERTAIN = ("assign", "access", "hex")
#: Looks like a generated token: capitals, small letters and digits.
_GENERATED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).{20,}"


def _matches(text: Column, number: int, pattern: str, group: int) -> Column:
    """All matches of one kind: their number, the lengths of the text before each and of each itself, and its value."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    listed = F.transform(parts, lambda part, at: F.struct(F.lit(number).alias("kind"), at.alias("at"), F.length(part["gap"]).cast("long").alias("gap"),
                                                          F.length(part["match"]).cast("long").alias("length"), part["value"].alias("value")))
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast("array<struct<kind:int,at:int,gap:bigint,length:bigint,value:string>>"))


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = 1) -> DataFrame:
    """``docs`` with ``secrets``: ``start``, ``end``, ``kind``, ``repositories``, ``owners`` and ``live`` of each finding, by ``start``.

    Positions count characters, the end is exclusive.  ``live`` values have at
    most ``most_owners`` different ``owner``; a NULL owner is one of its own.
    Kinds in ``CERTAIN`` are always listed.  ``bare`` tokens are
    listed only if live, outside all others, and either generated by their
    looks or assigned to a password somewhere.  ``docs`` has ``doc_id`` and ``text``; NULL texts
    have no secrets, and an existing ``secrets`` is replaced.  Rows may repeat.
    """
    others = [c for c in docs.columns if c != "secrets"]
    # Rows of the same document and text have the same findings, so these are worked out once.
    key = F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(("doc_id", repository, owner))), F.unhex(F.sha2("text", 256)).alias("text"))
    found = F.concat(*(_matches(F.col("text"), number, pattern, group) for number, (pattern, group, _) in enumerate(KINDS.values())))
    texts = docs.select(key.alias("key"), found.alias("found")).where(F.size("found") > 0).dropDuplicates(["key"])
    matches = texts.select("key", F.inline("found")).where("length is not null")
    along = Window.partitionBy("key", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counts = F.lit(False)
    for number, (_, _, rule) in enumerate(KINDS.values()):
        counts |= (F.col("kind") == number) & F.expr(rule)
    spans = (matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(along)).where(counts)
             .select("key", "kind", (F.col("end") - F.col("length")).alias("start"), "end", F.unhex(F.sha2("value", 256)).alias("digest"),
                     F.col("value").rlike(_GENERATED).alias("generated")))
    bare = list(KINDS).index("bare")
    ownership = spans.groupBy("digest").agg(
        F.count_distinct("key.k1").alias("repositories"), F.count_distinct(F.struct("key.k2")).alias("owners"),
        F.max(F.col("generated") | (F.col("kind") != bare)).alias("credential"))
    judged = (spans.join(ownership, "digest").withColumn("live", F.col("owners") <= most_owners)
              .where((F.col("kind") != bare) | (F.col("live") & F.col("credential"))))
    names = F.array(*map(F.lit, KINDS))
    listed = judged.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "repositories", "owners", "live"))).alias("all"))
    certain = F.filter("all", lambda s: s["kind"] != bare)
    # Texts have few secrets, so each bare token is compared with the certain ones of its text.
    alone = F.filter("all", lambda s: (s["kind"] != bare) | ~F.exists("certain", lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])))
    named = listed.withColumn("certain", certain).select("key", F.transform(alone, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind"), s["repositories"].alias("repositories"),
        s["owners"].alias("owners"), s["live"].alias("live"))).alias("secrets"))
    known = docs.select(*others, key.alias("_key"))
    none = F.array().cast(named.schema["secrets"].dataType)
    return (known.join(named, known["_key"].eqNullSafe(named["key"]), "left")
            .select(*(known[c] for c in others), F.coalesce("secrets", none).alias("secrets")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each certain kind in every document, a digest of their places, and all places."""
    found = find_secrets(read_documents(spark, tables_dir, "doc_id", "text", "source"))
    certain = F.filter("secrets", lambda s: s["kind"].isin(*CERTAIN))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, CERTAIN), F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))

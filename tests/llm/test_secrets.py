"""Secret scans against the patterns run one text at a time.  All credentials are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from storelens.llm.secrets import CERTAIN, find_secrets

RULES = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}
SCHEMA = "doc_id long, text string, source string, secrets int, key string, kind string"


def _certain(text):
    found = [(m.start(), number, m.end(), kind) for number, (kind, (pattern, counts)) in enumerate(RULES.items()) for m in pattern.finditer(text or "") if counts(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _texts():
    draw = random.Random(2)
    parts = ["token=", "Token : '", "PASSWORD=\"", "api_key=", "apikey:", "token=token:", "abcdefgh", "x9", "AKIA", "AKIAABCD", "ABCDEFGH1234", "0123456789abcdef" * 2,
             " ", "\n", "é", "日本", "😀", "'", "=", "deadbeef", "secret", "K", ".", "_"]
    yield from ("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(400))
    yield from ("", None, "word " * 300_000 + "token=abcdefgh " * 500)


def test_certain_kinds_equal_the_patterns(spark):
    rows = [(i, t, "one", 1, "k", "k") for i, t in enumerate(_texts())]
    rows += rows[:5] + [(3, "token=abcdefgh1", None, 1, "k", "k"), (None, "token=abcdefgh2", "two", 1, "k", "k")]
    got = find_secrets(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(got.columns) == sorted(c.split()[0] for c in SCHEMA.split(", "))
    found = [(r.doc_id, r.text, [(s.kind, s.start, s.end) for s in r.secrets if s.kind in CERTAIN]) for r in got.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(found, key=order) == sorted(((r[0], r[1], _certain(r[1])) for r in rows), key=order)


def test_owners_tell_examples_from_live_credentials(spark):
    copied, own, generated = "hunter2hunter2hunter2", "s3cr3ts3cr3ts3cr3t", "Zx81kQw7Lm42Pq90Rt65Yb"
    texts = [(1, f"password={copied}", "a"), (2, f"see {copied} here", "b"), (3, f"password: {own}", "a"), (4, f"again {own}, é", "a"),
             (5, f"key {generated}", "c"), (6, "words-that-just-9-go-on-and-on", "c"), (7, f"password={copied}", None)]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.owners, s.repositories, s.live) for s in r.secrets]
           for r in find_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert got == {1: [("assign", 0, 30, 3, 3, False)], 2: [], 3: [("assign", 0, 28, 1, 2, True)], 4: [("bare", 6, 24, 1, 2, True)],
                   5: [("bare", 4, 26, 1, 1, True)], 6: [], 7: [("assign", 0, 30, 3, 3, False)]}


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_no_python_workers(spark):
    plan = find_secrets(spark.createDataFrame([], SCHEMA).where(F.col("doc_id") > 0))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan

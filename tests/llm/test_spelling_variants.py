"""Spelling variants against a comparison of all pairs of words.  All words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from storelens.llm.spelling_variants import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def _expected(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), c, len(near[w]), n.get(form.get(w))) for w, c in n.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    letters, counts = "abcdeéÉß×", [5, 5, 6, 7, 12, 26, 30, 140, 700]
    words = {"".join(draw.choices(letters, k=draw.randint(5, 8))) for _ in range(60)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaab"}
    for _ in range(4):
        for w in list(words):
            k = draw.randrange(len(w))
            words.add(draw.choice([w[:k] + w[k + 1:], w[:k] + draw.choice(letters) + w[k:], w[:k] + draw.choice(letters) + w[k + 1:]]))
    bag = [w.upper() if draw.random() < .05 else w for w in sorted(words) for _ in range(draw.choice(counts))]
    draw.shuffle(bag)
    texts = [draw.choice([" ", "\n", ", ", "1", "日", "Ā"]).join(bag[i:i + 500]) for i in range(0, len(bag), 500)] + ["", None, "short words only"]
    got = spelling_variants(spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)).collect()
    expected = _expected(texts)
    assert len(got) == len(expected) > 300 and {tuple(r) for r in got} == expected
    assert any(r.root != r.form for r in got if r.form)


def test_no_documents(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []

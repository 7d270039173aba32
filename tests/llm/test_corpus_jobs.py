"""Corpus jobs against brute force on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import benchmark_leaks, byte_model, corpus, exact_copies, near_copies, repeated_bytes, repeated_windows, text_quality, token_blocks, toxicity
from storelens.llm.sentencepieces import PieceCodec, digest_pieces, encode_pieces, piece_model

SCHEMA = "doc_id long, text string, lang string, kept string, removed string, _doc long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage, long = text(90), text(4_000)
    rows = [text(draw.randint(5, 200)) for _ in range(25)]
    rows += [f"{text(30)} {passage}\n{text(9)}", f"{passage} {text(12)}", f"{text(3)}  {passage.upper()}", long, long, long + " end",
             "again " * 300, "", None, " ", "\n\n", "日本 語\t😀", "x", rows[0], rows[0], rows[1] + "!", "two  blanks \n here "]
    return list(enumerate(rows)) + [(3, rows[3]), (3, "another text of the same number"), (None, rows[2])]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with other columns whose names the results use too."""
    frame = spark.createDataFrame([(i, t, "en", "k", "r", 1) for i, t in rows], SCHEMA)
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"documents-{random.getrandbits(60)}")
    frame.repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_exact_copies(docs, rows):
    groups = Counter(t or "" for _, t in rows)
    keep = {t: max((i for i, u in rows if (u or "") == t and i is not None), default=None) for t in groups}
    weak = lambda chunk: F.length(chunk) % 7  # different chunks share it, so the next identifier is taken
    for found in (exact_copies.mark_exact_copies(docs), exact_copies.mark_exact_copies(docs, (weak, *exact_copies.IDENTIFIERS))):
        got = found.collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(
            (i, keep[t or ""], groups[t or ""], _sha(t or "")) for i, t in rows)
        assert Counter(r.text_sha256 for r in got if r.kept) == dict.fromkeys(map(_sha, groups), 1)


def test_token_blocks_round_trip(spark, docs, rows, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_blocks.write_token_blocks(docs, str(tmp_path / "blocks"), file)
    from tokenizers import Tokenizer
    tokenizer, at = Tokenizer.from_file(file), 0
    read = token_blocks.read_token_blocks(spark, str(tmp_path / "blocks")).orderBy("start").collect()
    for r, (i, t) in zip(read, sorted(rows, key=lambda r: (-1 if r[0] is None else r[0], r[1] or "")), strict=True):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, at, len(ids), ids)
        at += len(ids)


def test_strings_of_added_tokens_are_encoded_as_the_library_does():
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = token_blocks.WordEncoder(open(file, encoding="utf-8").read()), Tokenizer.from_file(file)
    texts = ["one<|endoftext|>two", "one <|endoftext|> two", "<|endoftext|>", "<|endoftext|>\n<|endoftext|> x", "<|endof text|>", "one two"]
    assert encoder.by_word
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert 50256 in np.frombuffer(encoder.encode(texts)[0], "<u4")


def test_words_of_letters_and_signs_need_no_splitting(monkeypatch):
    from types import SimpleNamespace

    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = token_blocks.WordEncoder(open(file, encoding="utf-8").read()), Tokenizer.from_file(file)
    letters = [chr(c) for c in range(0xC0, 0x250) if chr(c).isalpha()]
    texts = ["".join(letters), " ".join(letters), "\n".join(f"{c}x{s}" for c, s in zip(letters, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")),
             "end. The end.\nEnd, dogs' dogs dogs'; \nit said###", "word ... word... word..."]
    other, split = ["it's", "a1", "×", "÷x", "x…!", "日本", "(word)", "one-two", "x\u00a0y", "_a_"], []
    encode = encoder.tokenizer.encode_batch_fast
    monkeypatch.setattr(encoder, "tokenizer", SimpleNamespace(
        encode=library.encode, encode_batch_fast=lambda words, **how: split.extend(words) or encode(words, **how)))
    texts += [" ".join(["x", *other])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert set(split) == {f" {w}" for w in ["...", *other]}


@pytest.mark.parametrize("high", [1, 2, 50_000, 1 << 32])
def test_blocks_hold_any_ids(high):
    ids = np.random.default_rng(high).integers(0, high, 2_000, dtype=np.uint64).astype(np.uint32)
    assert (token_blocks.unpack(**token_blocks.pack(ids))[:len(ids)] == ids).all()


def test_pieces_and_their_source_bytes(docs, rows):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=piece_model())
    texts = Counter()
    for r in encode_pieces(docs, piece_model()).collect():
        text, p = r.text or "", r.pieces
        assert (p.ids, p.decoded) == (library.encode(text), library.decode(library.encode(text)))
        assert b"".join(text.encode()[a:b] for a, b in zip(p.starts, p.ends, strict=True)) == text.encode()
        texts[r.doc_id, r.text] += 1
    assert texts == Counter(rows)


def test_blank_signs_in_a_text_join_the_blanks_beside_them():
    codec = PieceCodec(open(piece_model(), "rb").read())
    texts = ["a▁ 日本", "▁ é", "one▁ two", "▁▁ 語 ▁", "plain text"]
    assert codec.by_word
    assert [ids.tolist() for ids in codec.encode(texts)] == codec.processor.encode(texts)


def test_spans_come_from_the_recorded_alignment(monkeypatch):
    codec, seen = PieceCodec(open(piece_model(), "rb").read()), []
    normalise = codec.normalise
    monkeypatch.setattr(codec, "normalise", lambda text: seen.append(text) or normalise(text))
    texts = ["one two", " é  日本 😀", "a▁ b"]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        starts, ends = codec.spans(text, ids)
        assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()
    assert seen == texts


def test_character_map_follows_the_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
    library = SentencePieceNormalizer(rule_name="nmt_nfkc")
    known = sentencepiece_model_pb2.ModelProto.FromString(open(piece_model(), "rb").read())
    known.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    codec = PieceCodec(known.SerializeToString())
    for text in ("ﬁne Ａ１ ½ x", "  two  blanks ", "㍿ é", ""):
        normal, starts = codec.normalise(text)
        assert normal.decode().replace("▁", " ").strip() == library.normalize(text).replace("▁", " ").strip()
        assert (np.diff(starts) >= 0).all()


def test_repeated_windows(docs, rows):
    size, seen, expected = 20, {}, Counter()
    ordered = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    for i, t in ordered:
        words, own = WORD.findall(t or ""), set()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            if window in own or seen.get(window, i) != i:
                gone[k:k + size] = [True] * size
            own.add(window)
        for window in own:
            seen.setdefault(window, i)
        expected[i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)] += 1
    found = repeated_windows.remove_repeated_windows(docs).collect()
    assert Counter((r.doc_id, r.n_words, sum(x.words for x in r.removed), r.kept_text) for r in found) == expected


def test_repeated_bytes(docs, rows):
    length = 400
    texts = [(t or "").encode() for _, t in rows]
    counts = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    expected = Counter()
    for (i, _), t in zip(rows, texts, strict=True):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if counts[t[k:k + length]] > 1:
                gone[k:k + length] = True
        expected[i, len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = repeated_bytes.remove_repeated_bytes(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in found) == expected


def test_close_fingerprints_are_all_found(spark):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(40)] + [0]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), k)) for p in prints for k in (1, 2, 3)]
    frame = spark.createDataFrame([(near_copies._signed(p),) for p in set(prints)], "fingerprint long")
    for distance in (1, 2, 3):
        found = {frozenset((r.a, r.b)) for r in near_copies.close_pairs(frame, distance).collect()}
        assert found == {frozenset(map(near_copies._signed, (a, b))) for a in set(prints) for b in set(prints)
                         if 0 < (a ^ b).bit_count() <= distance}


def test_chains_of_near_copies_make_one_group(spark):
    prints = [(n + 1, (1 << 2 * n) - 1) for n in range(20)] + [(99, 1 << 60), (None, 1 << 60), (7, 1 << 60)]
    found = near_copies.group_near_copies(spark.createDataFrame(prints, "doc_id long, fingerprint long")).collect()
    assert {(r.doc_id, r.component_id) for r in found if r.fingerprint != 1 << 60} == {(n + 1, 1) for n in range(20)}


def test_leaks_are_found_and_others_left_alone(spark, docs, rows):
    passage = " ".join(rows[5][1].split()[:40])
    items = spark.createDataFrame([(1, re.sub('[a-z]', lambda c: c[0].upper(), passage)), (2, "words that no document has at all"), (3, None), (4, "...")], "item_id long, text string")
    extra = spark.createDataFrame([(900, f"before it {passage}, and after"), (901, passage[::-1])], "doc_id long, text string")
    for at_once in (1, 100):
        found = benchmark_leaks.find_leaks(docs.select("doc_id", "text").union(extra), items, at_once).where("size(leaks) > 0").collect()
        assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(5, 1), (900, 1)}


def test_text_probabilities(docs, rows):
    held = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [[*WORD.findall((t or "").translate(lower)), "\n"] for _, t in rows]
    counts = Counter(w for (i, _), own in zip(rows, words, strict=True) if not held(i) for w in own)
    total = counts.total()
    expected = Counter((i, len(own), sum(w in counts for w in own), round(sum(log10((counts[w] + .1) / (total + .1 * (len(counts) + 1))) for w in own), 5))
                       for (i, _), own in zip(rows, words, strict=True))
    found = byte_model.score_texts(docs, byte_model.fold("doc_id", 10) == 0).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in found) == expected
    assert all(r.train_tokens == total and r.score <= 0 for r in found)


@pytest.mark.parametrize("common", [100, 1_000_000])
def test_text_scores_use_every_context(spark, monkeypatch, common):
    monkeypatch.setattr(byte_model, "COMMON_RUNS", common, raising=False)
    draw = random.Random(8)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for _ in range(8)]
    rows = [*enumerate(texts), (8, texts[0][:3_000]), (9, "abc é 日本 the end"), (10, None)]
    after: dict[bytes, Counter] = {}
    for text in texts:
        data = b"\0" * 4 + text.encode()
        for k in range(4, len(data)):
            for order in range(5):
                after.setdefault(data[k - order:k], Counter())[data[k]] += 1

    def chance(context: bytes, byte: int) -> float:
        offered, share = set(), 1.0
        for order in range(4, -1, -1):
            seen = {b: n for b, n in after.get(context[4 - order:], {}).items() if b not in offered}
            if byte in seen:
                return share * (seen[byte] - 0.5) / sum(seen.values())
            if seen:
                share *= len(seen) / 2 / sum(seen.values())
            offered |= seen.keys()
        return share / (256 - len(offered))

    places = sum(map(len, texts)) + len(texts) + 2
    end = log10((len(texts) + 1) / places), log10(1 - (len(texts) + 1) / places)
    found = byte_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 8).collect()
    assert len(found) == len(rows)
    for r in found:
        data = b"\0" * 4 + (rows[r.doc_id][1] or "").encode()
        assert r.score == pytest.approx(sum(log10(chance(data[k - 4:k], data[k])) + end[1] for k in range(4, len(data))) + end[0], rel=1e-5)


def test_byte_probabilities_sum_to_one():
    text, levels = b"\0" * byte_model.ORDER + b"abracadabra, abracadabra", []
    for order in range(byte_model.ORDER + 1):
        runs = Counter(int.from_bytes(text[k - order:k + 1], "big") for k in range(byte_model.ORDER, len(text)))
        levels.append((np.array(list(runs)), np.array(list(runs.values()))))
    table = byte_model.ByteModel(levels).table.reshape(-1, 256).astype(float)
    assert np.allclose((10 ** table).sum(axis=1), 1, atol=1e-4)


def test_classifiers_on_rows_not_seen(spark):
    draw = random.Random(9)
    text = lambda: " ".join("".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(60))
    rows = [(n, f"{text()} insult {text()}" if n % 4 == 0 else text(), int(n % 4 == 0)) for n in range(600)]
    labelled = spark.createDataFrame([*rows[:450], (None, None, 0), (1, "unlabelled", None)], "doc_id long, text string, label int")
    unseen = spark.createDataFrame([*rows[450:], (0, None, 0)], "doc_id long, text string, label int")
    toxic = unseen.select("label", toxicity.toxicity_score("text", toxicity.train_toxicity(labelled)).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in toxic]) > 0.95
    loud = F.when(F.col("label") == 0, F.regexp_replace("text", " ", "!! ")).otherwise(F.col("text"))
    model = text_quality.train_quality(labelled.withColumn("text", loud))
    good = unseen.withColumn("text", loud).select("label", text_quality.quality_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in good]) > 0.95


def test_labels_join_without_moving_texts(spark, docs, tmp_path):
    labels = spark.createDataFrame([(n, n % 2) for n in range(0, 60, 3)] + [(3, 1), (3, 1), (3, 0), (6, None), (None, 1), (999, 1)], "doc_id long, label int")
    many = spark.range(70_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    many.coalesce(1).write.parquet(f"{tmp_path}/many")  # more rows than one bitmap holds
    far = spark.range(0, 70_000, 7).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("label"))
    for texts, known in ((docs.where("text is null or text != 'x'").select("doc_id", "text"), labels), (spark.read.parquet(f"{tmp_path}/many"), far)):
        found = corpus.with_labels(texts, known)
        assert Counter(found.collect()) == Counter(texts.join(known, "doc_id").collect())
        found.write.format("noop").mode("overwrite").save()
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_stages_keep_columns_and_rows(spark, docs, rows):
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.dtypes == docs.dtypes
        texts = [r.text or "" for r in kept.collect()]
        assert len(texts) == len(set(texts)) and rows[7][1] in texts
        assert stage(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("labels", [[], [None], [0, 0, 0], [1, 1, 1]])
def test_scores_without_two_classes(spark, labels):
    known = spark.createDataFrame([(n, f"some text {n}", label) for n, label in enumerate(labels)], "doc_id long, text string, label int")
    texts = spark.createDataFrame([("some text",), (None,), ("other",)], "text string")
    expected = {0: lambda s: s < 0.5, 1: lambda s: s > 0.5}.get(labels[0] if labels else None, lambda s: s == 0.5)
    for score in (toxicity.toxicity_score("text", toxicity.train_toxicity(known)), text_quality.quality_score("text", text_quality.train_quality(known))):
        assert all(expected(r.s) for r in texts.select(score.alias("s")).collect())


def test_words_that_share_a_polynomial_hash_are_told_apart(spark):
    pattern = ["a"]
    for _ in range(11):  # two words of 2,048 letters whose polynomial hashes modulo 2**64 are equal for any odd base
        pattern = pattern + ["b" if c == "a" else "a" for c in pattern]
    one, other = "".join(pattern), "".join("b" if c == "a" else "a" for c in pattern)
    rest = " ".join(f"w{n}" for n in range(19))
    docs = spark.createDataFrame([(1, f"{rest} {one}"), (2, f"{rest} {other}"), (3, f"{rest} {one}")], "doc_id long, text string")
    assert {r.doc_id: sum(x.words for x in r.removed) for r in repeated_windows.remove_repeated_windows(docs).collect()} == {1: 0, 2: 0, 3: 20}
    known = {r.doc_id: r.n_known for r in byte_model.score_texts(docs, F.col("doc_id") == 2).collect()}
    assert known == {1: 21, 2: 20, 3: 21}


def test_other_columns_come_back(spark):
    names = ["doc_id", "_doc", "_recipe", "_others", "_found", "text", "n_tokens", "score", "kept"]
    docs = spark.createDataFrame([(1, "d", "r", "o", "f", "some text", -1, -2, "k")], names)
    for found, new in ((repeated_windows.remove_repeated_windows(docs), set()), (exact_copies.mark_exact_copies(docs), {"kept"}),
                       (byte_model.score_texts(docs, F.lit(False)), {"text", "n_tokens", "score"}), (digest_pieces(docs, piece_model()), {"n_tokens"})):
        assert len(found.columns) == len(set(found.columns))
        kept = [c for c in names if c not in new]
        assert found.select(*kept).collect() == docs.select(*kept).collect()


def test_altered_items_are_found_as_by_brute_force(spark):
    draw = random.Random(11)
    vocabulary = [f"w{n}" for n in range(300)]
    start = "which of the following answers is right".split()  # runs that many items share
    items = [(n, start * (n % 2) + draw.choices(vocabulary, k=draw.choice([1, 3, 5, 12, 30, 60]))) for n in range(60)]
    docs = []
    for n, words in items:
        for changes in range(4):
            words = list(words)
            if changes:
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            docs.append((len(docs), draw.choices(vocabulary, k=draw.choice([0, 20])) + words + draw.choices(vocabulary, k=draw.choice([0, 20]))))

    def shingles(words, size):
        return Counter(tuple(words[k:k + size]) for k in range(len(words) - size + 1))

    def similar(words, item):
        size, length = min(5, len(item)), min(len(item), len(words))
        own = shingles(item, size)
        return any((own & window).total() >= 0.8 * (own | window).total() > 0
                   for k in range(len(words) - length + 1) for window in [shingles(words[k:k + length], size)])

    expected = {(d, i) for d, words in docs for i, item in items if similar(words, item)}
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string")
    found = benchmark_leaks.find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).select("doc_id", F.inline("leaks")).collect()
    found = {(r.doc_id, r.item_id) for r in found}
    assert found <= expected and len(found) >= 0.95 * len(expected) and len(expected) > 100


def test_possible_items_join_by_shuffle_too(spark, docs, rows, monkeypatch):
    items = spark.createDataFrame([(None, rows[5][1]), (None, rows[5][1]), (7, "")], "item_id long, text string")
    for most in (benchmark_leaks.BROADCAST_BYTES, -1):
        monkeypatch.setattr(benchmark_leaks, "BROADCAST_BYTES", most)
        found = benchmark_leaks.find_leaks(docs, items).collect()
        assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
        assert [(r.doc_id, [x.item_id for x in r.leaks]) for r in found if r.leaks] == [(5, [None])]
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).where("leaks = array()").count() == len(rows)


def test_fingerprints(docs, rows):
    from xxhash import xxh64_intdigest
    expected = Counter()
    for i, t in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
        runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
        expected[i, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))] += 1
    found = docs.select("doc_id", near_copies.fingerprint("text").alias("p")).collect()
    assert Counter((r.doc_id, r.p % (1 << 64)) for r in found) == expected


def test_all_stages_in_a_row(spark, tmp_path):
    draw = random.Random(12)
    text = lambda n=60: " ".join("".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(n))
    item = text(30)
    texts = {n: f"{text()} insult {text()}" if n % 4 == 0 else text() for n in range(400)}
    toxic = {n for n in texts if n % 4 == 0}
    long = text(3_000)
    texts |= {1001: texts[1], 1002: long, 1003: long + " end", 1005: f"{text()} {item} {text()}", 1006: None, 1007: ""}
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(n, int(n in toxic)) for n in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert len(kept) == len(found)
    assert 1 not in kept and 1001 in kept  # the later of two equal texts stays
    assert 1002 in kept and 1003 not in kept and 1005 not in kept
    assert len(kept & {1006, 1007}) == 1
    clean = set(range(400)) - toxic - {1}
    assert len(kept & toxic) <= 0.05 * len(toxic) and len(kept & clean) >= 0.95 * len(clean)

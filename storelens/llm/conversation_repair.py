"""Repairs the turn structure of chats: the cheapest edits that make roles alternate and leave no faulty turn.

Every conversation becomes a signature, one letter for the role and fault of
each turn.  Conversations with equal signatures need equal edits, and those
that end alike need equal edits from there on.  The distinct signatures are
therefore sorted from their ends and form a word graph whose nodes are the
shared endings: the cost to go and the best next edit are worked out once for
each node and state of the role grammar, then every signature is walked once.

Edits are ``K`` keep, ``R`` give the turn the other role, ``D`` delete and
``I`` insert an empty turn.  What is left is an optional system turn and then
pairs of a user and an assistant turn, or nothing at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Grammar: from each state, the state after each role.  States: start, after system, after user, after assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or changed turn gets in each state.
_FILL = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
_ENDS = (0, 3)  # a conversation may end in these states

_BLANKS = r"\x20\x09-\x0D"
_BATCH = 10_000


def _node(letter: str | None, after: list[tuple[int, str]] | None) -> list[tuple[int, str]]:
    """Cost to go and best edit in each grammar state for an ending that starts with ``letter``.

    ``after`` is the node of the ending without it.  Upper case marks a
    truncated turn, ``x`` one that must go, ``o`` another role; no letter is
    the empty ending.  Equal costs go to the edit whose initial comes first,
    which makes the whole audit the least.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        if letter is None:
            options.append({"": 0} if state in _ENDS else {})
            continue
        options.append(here := {"D": DELETE + after[state][0]})
        if letter != "x":
            extra = TRUNCATED * letter.isupper()
            here["R"] = REROLE + extra + after[_NEXT[state][_FILL[state]]][0]
            if (to := _NEXT[state].get(letter.lower())) is not None:
                here["K"] = extra + after[to][0]
    cost = [min(o.values(), default=1 << 60) for o in options]
    follow = [_NEXT[state][_FILL[state]] for state in range(4)]
    for _ in range(2):  # after two inserted turns the grammar is where it was
        cost = [min(cost[state], INSERT + cost[follow[state]]) for state in range(4)]
    for state in range(4):
        options[state]["I"] = INSERT + cost[follow[state]]
    return [(cost[state], min(edit for edit, c in options[state].items() if c == cost[state])) for state in range(4)]


def _walk(signature: str, nodes: list[list[tuple[int, str]]]) -> str:
    """The best edits of a signature, given the node of each of its endings, shortest first."""
    edits, state, left = [], 0, len(signature)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        letter = signature[-left].lower() if left else ""
        if edit != "D":
            state = _NEXT[state][letter if edit == "K" else _FILL[state]]
        left -= edit != "I"
    return "".join(edits)


def cheapest_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of each signature; these come sorted from their ends, so nodes are kept while the ending is shared."""
    nodes, before = [_node(None, None)], ""
    for batch in batches:
        costs, audits = [], []
        for signature in batch["signature"].to_pylist():
            backward = signature[::-1]
            shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(backward, before)))
            del nodes[shared + 1:]
            for letter in backward[shared:]:
                nodes.append(_node(letter, nodes[-1]))
            before = backward
            costs.append(nodes[-1][0][0])
            audits.append(_walk(signature, nodes))
        yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["signature", "cost", "audit"])


def _signatures(schema: pa.Schema):
    """One row per conversation from its turns, which come together and in order."""
    def finish(state: dict) -> dict:
        turns = state.pop("turns")
        state.pop("seen"), state.pop("last")
        low, high = state.pop("low"), state.pop("high")
        return state | {"signature": "".join(state["signature"]), "gaps": high - low + 1 - turns if turns else 0}

    def signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        for batch in batches:
            for conv, turn, initial, fault, digest in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault", "digest")), strict=True):
                if now is None or conv != now["conv_id"]:
                    if now:
                        out.append(finish(now))
                    now = {"conv_id": conv, "signature": [], "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0,
                           "turns": 0, "low": turn, "high": turn, "seen": set(), "last": None}
                if turn is not None:
                    now["turns"] += turn != now["high"] or not now["turns"]
                    now["low"], now["high"] = turn if now["low"] is None else now["low"], turn
                fault = "duplicate" if fault != "blank" and digest in now["seen"] else fault
                now["seen"].add(digest)
                if fault:
                    now[fault] += 1
                now["illegal"] += now["last"] is not None and now["last"] + initial not in ("su", "ua", "au")
                now["last"] = initial
                known = initial if initial in ("s", "u", "a") else "o"
                now["signature"].append("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)
            if len(out) >= _BATCH:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist([*out, *([finish(now)] if now else [])], schema)

    return signatures


def _digest():
    """Tells turns of a conversation apart without moving their texts."""
    return F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))


def _known_values(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: faults found, ``cost`` and ``audit``, the initials of the cheapest edits in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns count in the order of ``turn``, NULL first, and rows of
    the same ``turn`` in an order that depends on their content alone.  A NULL role or text counts as one blank.
    A turn's first fault counts: ``blank`` without any text, ``duplicate`` if
    role and text came earlier, ``truncated`` if it ends without a full stop,
    question or exclamation mark.  ``gaps`` are missing turn numbers,
    ``illegal`` neighbouring roles that may not follow each other.  An empty
    table gives no rows.

    Texts don't move.  The turns of a conversation pass one task in order, as
    every repair depends on the turns before; that task holds 32 bytes per
    turn of one conversation.
    """
    marks = _known_values(turns).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), _digest().alias("digest"),
        F.when(~F.col("text").rlike(f"[^{_BLANKS}]"), "blank").when(~F.col("text").rlike(rf"[.!?][{_BLANKS}]*\z"), "truncated").alias("fault"))
    counts = [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")]
    schema = T.StructType([turns.schema["conv_id"], T.StructField("signature", T.StringType()), *counts])
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    found = ordered.mapInArrow(_signatures(_arrow_schema(schema)), schema)
    backward = F.reverse("signature")
    distinct = found.select("signature").distinct().repartitionByRange(backward).sortWithinPartitions(backward)
    edits = distinct.mapInArrow(cheapest_edits, "signature string, cost long, audit string")
    return found.join(edits, "signature").drop("signature")


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _edited(schema: pa.Schema):
    """Repaired turns from each conversation's audit, which comes first, and its turns in order."""
    def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, position, conv, out = "", 0, 0, 0, None, []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal position, state
            out.append({"conv_id": conv, "position": position, "edit": edit, "role": role, "text": text})
            position += 1
            state = _NEXT[state][role[0]]

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                add("I", _ROLES[_FILL[state]], "")
                at += 1

        for batch in batches:
            for own, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if audit is not None:
                    conv, edits, at, state, position = own, audit, 0, 0, 0
                    insert()
                    continue
                edit, at = edits[at], at + 1
                if edit != "D":
                    add(edit, role if edit == "K" else _ROLES[_FILL[state]], text)
                insert()
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []

    return edited


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns left by the edits of ``repairs``: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text``.

    ``repairs`` comes from ``plan_repairs`` over the same ``turns``.  The turns
    of a conversation come together and in order.  Nothing comes for one of which
    nothing is left.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("position", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("edit", "role", "text"))])
    rows = _known_values(turns).select("conv_id", F.lit(1).alias("kind"), "turn", _digest().alias("digest"), F.lit(None).cast("string").alias("audit"), "role", "text")
    heads = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("digest"), "audit",
                           F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    ordered = rows.unionByName(heads).repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "digest")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edited(_arrow_schema(schema)), schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the lines ``role:text`` of ``repaired_turns``, hashed while they pass."""
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = _arrow_schema(schema)

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest, out = None, None, []
        for batch in batches:
            for own, position, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text")), strict=True):
                if position == 0:
                    if digest:
                        out.append({"conv_id": conv, "repaired_sha256": digest.hexdigest()})
                    conv, digest = own, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if len(out) >= _BATCH:
                yield pa.RecordBatch.from_pylist(out, arrow)
                out = []
        if digest:
            out.append({"conv_id": conv, "repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(out, arrow)

    return repaired.mapInArrow(digests, schema)

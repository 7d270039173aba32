"""Conversation repair against a search over all edits.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from storelens.llm.conversation_repair import conversation_digests, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, position int"


def _expected(turns):
    """Faults, cost, audit and repaired lines of one conversation, by trying edits in order of cost and name."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0))
    seen, faults = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, lines = heapq.heappop(queue)
        roles = "".join(r[:1] for r, _ in lines)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if not re.fullmatch("s?(ua)*u?", roles) or len(lines) > len(turns) + 3:
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*lines, (role, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, lines))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*lines, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", at + 1, (*lines, (other, text))))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest())


def _conversations():
    draw = random.Random(5)
    texts = ["Yes.", "No!", "and so", "Why? ", " \n", "", None, "Fine.\t", "日本.", "é"]
    for conv in range(250):
        n = draw.choice([1, 1, 2, 3, 4, 5, 6])
        numbers = sorted(draw.sample(range(9), n))
        turns = [(t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), draw.choice(texts) if draw.random() < .6 else f"Turn {t}.") for t in numbers]
        turns += turns[-1:] * (draw.random() < .2)
        yield conv, [(None, *turns[0][1:]), *turns[1:]] if draw.random() < .1 else turns
    yield 250, [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3_000)]


def test_edits_are_the_cheapest(spark):
    conversations = dict(_conversations())
    rows = [(c, *turn, "mine", 7) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = plan_repairs(turns).persist()
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired_turns(turns, repairs)).collect()}
    long = conversations.pop(250)
    nothing = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, nothing)) for r in repairs.collect()}
    assert got.pop(250) == (0, 0, 0, 0, 0, 0, "K" * 3_000, hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in long).encode()).hexdigest())
    assert got == {c: _expected(turns) for c, turns in conversations.items()}


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(none).collect() == [] == repaired_turns(none, plan_repairs(none)).collect()

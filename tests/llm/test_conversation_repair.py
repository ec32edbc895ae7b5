"""Repaired conversations against a search through all edits in the order of cost.

All conversations here are made up for the tests, faults included.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest
from pyspark.sql import functions as F

from planwatch.llm import conversation_repair
from planwatch.llm.conversation_repair import audit_conversations, repair_conversations

TURN = "conv_id bigint, turn int, role string, text string"
NEXT = {"": "user", "system": "user", "assistant": "user", "user": "assistant"}


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest_repair(turns):
    """Cost, audit and turns of the first complete repair in the order of cost, then of the audit."""
    faults, done = faults_of(turns), set()
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i > len(turns):
            return cost, audit, out
        following = NEXT[last]
        heapq.heappush(heap, (cost + 3, audit + "I", i, following, (*out, (following, ""))))
        if i == len(turns):
            if last in ("", "assistant"):
                heapq.heappush(heap, (cost, audit, i + 1, last, out))
            continue
        role, text = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
        if faults[i] in ("", "truncated"):
            cost += 3 if faults[i] else 0
            heapq.heappush(heap, (cost + 3, audit + "R", i + 1, following, (*out, (following, text))))
            if role == following or role == "system" and not last or role == "user" and last == "":
                heapq.heappush(heap, (cost, audit + "K", i + 1, role, (*out, (role, text))))
    raise AssertionError("every conversation can be repaired")


def made_up_turns():
    draw, rows = random.Random(8), []
    for conv in range(150):
        for turn in range(draw.choice((1, 2, 3, 5, 8, 40))):
            role = draw.choice(("user", "assistant", "user", "tool", None)) if draw.random() < 0.2 else ("user", "assistant")[turn % 2]
            if turn == 0 and draw.random() < 0.3:
                role = "system"
            text = draw.choice(("Yes.", "Why? ", "\n", None, "It breaks o", "wait", "")) if draw.random() < 0.4 else f"Line {draw.random()}!"
            if draw.random() > 0.05:
                rows.append((conv, turn, role, text))
    return rows


@pytest.mark.parametrize("chunk_bits", [12, 1])
def test_audits_equal_a_search_through_all_edits(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", chunk_bits)
    rows = made_up_turns()
    found = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, TURN).repartition(3)).collect()}
    groups = {c: list(g) for c, g in itertools.groupby(rows, key=lambda r: r[0])}
    assert found.keys() == groups.keys()
    for conv, turns in groups.items():
        row, said = found[conv], [(role, text) for _, _, role, text in turns]
        cost, audit, out = cheapest_repair(said)
        faults, initials = faults_of(said), "".join((role or " ")[0] for role, _ in said)
        numbers = [t for _, t, _, _ in turns]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert (row.cost, row.audit) == (cost, audit), said
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_edits_give_the_repaired_turns(spark):
    rows = [(1, None, "assistant", "Who is there?"), (1, 2, "user", "It is me."), (1, 2, "user", "It is me."), (1, 3, "user", "Open"),
            (None, 1, "user", "Alone.")]
    turns = spark.createDataFrame(rows, TURN).withColumn("place", F.lit("x"))
    found = repair_conversations(turns).orderBy("conv_id", "place").select("conv_id", "edit", "turn", "role", "text", "cost").collect()
    assert [tuple(r) for r in found] == [
        (None, "K", 1, "user", "Alone.", 0), (None, "I", None, "assistant", "", 3),
        (1, "I", None, "user", "", 3), (1, "K", None, "assistant", "Who is there?", 0), (1, "K", 2, "user", "It is me.", 0),
        (1, "D", 2, "user", "It is me.", 4), (1, "R", 3, "assistant", "Open", 6)]


def test_one_long_conversation_is_worked_on_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "CHUNK_BITS", 4)
    # Long stretches of repeats between the few turns that stay.
    said = [(("user", "assistant")[i % 2], f"Turn {i}." if i % 70 < 3 or i % 211 == 0 else "Again.") for i in range(900)]
    turns = spark.createDataFrame([(7, i, *s) for i, s in enumerate(said)], TURN)
    row = audit_conversations(turns.repartition(4)).first()
    cost, audit, _ = cheapest_repair(said)
    assert (row.cost, row.audit) == (cost, audit)


def test_empty_table(spark):
    turns = spark.createDataFrame([], TURN)
    assert audit_conversations(turns).count() == 0 and repair_conversations(turns).count() == 0

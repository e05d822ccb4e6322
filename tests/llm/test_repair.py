"""Repair of conversations against a search through all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from bizlens.llm import repair


def cheapest(turns: list[tuple[str, str]], state: int = 0, ends: tuple[int, ...] = (0, 3)) -> tuple[int, str] | None:
    """Cost and first letters of the cheapest edits, by trying all in order of cost and letters."""
    heap, done = [(0, "", 0, state)], set()
    while heap:
        cost, edits, i, s = heapq.heappop(heap)
        if i == len(turns) and s in ends:
            return cost, edits
        if (i, s) in done:
            continue
        done.add((i, s))
        wanted = "a" if s == 2 else "u"
        after = {"u": 2, "a": 3}
        heapq.heappush(heap, (cost + 2, edits + "I", i, after[wanted]))
        if i < len(turns):
            role, fault = turns[i]
            late = fault == "t"
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, s))
            if fault not in "bd":
                heapq.heappush(heap, (cost + 2 + late, edits + "R", i + 1, after[wanted]))
                if role == wanted or (role == "s" and s == 0):
                    heapq.heappush(heap, (cost + late, edits + "K", i + 1, after.get(role, 1)))
    return None


def plain_repair(rows: list[tuple]) -> tuple:
    """All columns of a conversation's repair, worked out turn by turn."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        words = text.encode().split()
        faults.append("b" if not words else "d" if (role, text) in seen else " " if words[-1][-1:] in (b".", b"!", b"?") else "t")
        seen.add((role, text))
    initials = [r[1][:1] or "-" for r in rows]
    cost, audit = cheapest(list(zip(initials, faults)))
    out, last, i = [], "a", 0
    for edit in audit:
        wanted = "assistant" if last == "u" else "user"
        if edit == "I":
            out.append((wanted, ""))
        else:
            _, role, text = rows[i]
            i += 1
            if edit == "D":
                continue
            out.append((wanted if edit == "R" else role, text))
        last = out[-1][0][:1]
    numbers = {r[0] for r in rows if r[0] is not None}
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("most", [3, 9, 40])
def test_blocks_equal_a_search_through_all_edits(most):
    rng = random.Random(most)
    for _ in range(150):
        turns = [(rng.choice("suuaa-"), rng.choice("bdtt    ")) for _ in range(rng.randint(0, most))]
        code = "".join(map("".join, turns))
        costs = repair.block_costs(code)
        for state in range(4):
            assert min(costs[4 * state + end] + repair.ENDING[end] for end in range(4)) == cheapest(turns, state)[0]
        edits, end = repair.block_edits(code, repair.ENDING, 0)
        edits += "I" * (repair.ENDING[end] // 2)
        assert edits == cheapest(turns)[1]


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(8)
    said = ["Yes.", "What?", "cut off", "No! ", "  ", "", None, "très bien.\n"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]

    def turn(i: int) -> tuple:
        role = "user" if i % 2 == 0 else "assistant"
        return (None if rng.random() < 0.03 else i + (rng.random() < 0.1), role if rng.random() < 0.8 else rng.choice(roles),
                f"Turn {i}." if rng.random() < 0.7 else rng.choice(said))

    out = {c: [turn(i) for i in range(rng.randint(1, 12))] for c in range(60)}
    out[60] = [turn(i) for i in range(1500)]
    out[61] = [(0, "user", "again.")] * 150
    out[None] = [turn(i) for i in range(5)]
    out[62], out[63] = [(None, "user", " ")], [(3, "assistant", "long " * 50_000)]
    return out


def test_conversations_equal_a_search_through_all_edits(spark, conversations):
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("n", F.lit("x")).repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 99]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair.conversation_repairs(turns, ids).collect()}
    assert got.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: plain_repair(t) for c, t in conversations.items()}
    assert repair.repair_edits(turns.limit(0)).count() == 0


def test_edits_tell_what_was_done(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "user", "I am here."), (1, 4, "user", "And you?")]
    edits = repair.repair_edits(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(e.edit, e.turn, e.fault, e.was, e.role, e.text) for e in edits] == [
        ("K", 0, None, "user", "user", "Hello."), ("D", 1, "duplicate", "user", "user", "Hello."),
        ("I", None, None, None, "assistant", ""), ("K", 2, None, "user", "user", "I am here."), ("R", 4, None, "user", "assistant", "And you?")]

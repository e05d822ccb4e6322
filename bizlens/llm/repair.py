"""Repair of damaged conversations by the cheapest edits, found by auctions over a lattice of roles."""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import join_measured, stored
from bizlens.operators.keys import assign_keys
from bizlens.session import ship_to_executors

#: Turns whose lattice is solved at once; a longer conversation is solved in many such blocks side by side.
BLOCK = 64
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Where a conversation stands: at its start, after the system, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that each role leads to, and what an inserted or changed role becomes in each state.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of ending in each state: empty and answered conversations may end, others need inserted turns.
ENDING = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 40

Arc = tuple[str, int, int]


def _arcs(turns: str, ending: tuple[int, ...]) -> list[list[Arc]]:
    """Arcs (edit, target, cost) of the lattice over ``turns``; node ``4 * i + state`` stands before turn ``i``.

    A turn takes two characters: the initial of its role and its fault, ``b``, ``d``, ``t`` or a blank.
    The last node is the goal, reached from each final state at the cost in ``ending``. Arcs that
    cannot lead there are left out.
    """
    size = len(turns) // 2
    goal = 4 * size + 4
    arcs: list[list[Arc]] = [[] for _ in range(goal + 1)]
    alive = [False] * goal + [True]
    for state, cost in enumerate(ending):
        if cost < NEVER:
            arcs[4 * size + state] = [("", goal, cost)]
            alive[4 * size + state] = True
    for i in reversed(range(size)):
        role, fault = turns[2 * i:2 * i + 2]
        here, there, late = 4 * i, 4 * i + 4, TRUNCATED if fault == "t" else 0
        options = []
        for state in range(4):
            found = [("D", there + state, DELETE), ("I", here + NEEDED[state], INSERT)]
            if fault not in "bd":
                if (state, role) in AFTER:
                    found.append(("K", there + AFTER[state, role], late))
                found.append(("R", there + NEEDED[state], REROLE + late))
            options.append(found)
        for _ in range(3):
            for state in range(4):
                alive[here + state] = any(alive[a[1]] for a in options[state])
        for state in range(4):
            arcs[here + state] = [a for a in options[state] if alive[a[1]]]
    return arcs


def _auction(arcs: list[list[Arc]], prices: list[int], source: int) -> int:
    """Cost of the shortest path from ``source`` to the last node; ``prices`` are raised in place.

    No node is ever priced above an arc's cost plus the price at its end. The path grows along an
    arc that meets this bound; where none does, the price of its last node rises to it and the path
    shrinks by that node. Once the goal is reached, every arc on a shortest path meets the bound.
    """
    goal, path = len(arcs) - 1, [source]
    if not arcs[source]:
        return NEVER
    while path[-1] != goal:
        node = path[-1]
        bound, target = min((cost + prices[to], to) for _, to, cost in arcs[node])
        if prices[node] < bound:
            prices[node] = bound
            if len(path) > 1:
                path.pop()
        else:
            path.append(target)
    return prices[source] - prices[goal]


@lru_cache(1 << 14)
def block_costs(turns: str) -> tuple[int, ...]:
    """Least cost from each state before ``turns`` to each state after them, row by row."""
    columns = []
    for end in range(4):
        arcs = _arcs(turns, tuple(0 if s == end else NEVER for s in range(4)))
        prices = [0] * len(arcs)
        columns.append([_auction(arcs, prices, state) for state in range(4)])
    return tuple(columns[end][state] for state in range(4) for end in range(4))


@lru_cache(1 << 14)
def block_edits(turns: str, ending: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first in order of ASCII of the cheapest edits of ``turns``, and the state they lead to."""
    arcs = _arcs(turns, ending)
    prices = [0] * len(arcs)
    _auction(arcs, prices, state)
    # Arcs that meet the bound may also lead where the goal is not reached at that price; such nodes are left for good.
    path: list[tuple[int, str]] = [(state, "")]
    untried = {state: sorted(arcs[state], reverse=True)}
    while path[-1][0] != len(arcs) - 1:
        node = path[-1][0]
        while untried[node]:
            edit, target, cost = untried[node].pop()
            if prices[node] == cost + prices[target] and target not in untried:
                untried[target] = sorted(arcs[target], reverse=True)
                path.append((target, edit))
                break
        else:
            path.pop()
    return "".join(edit for _, edit in path), path[-2][0] % 4


def _in_order(turns: DataFrame) -> list[Column]:
    """The order of a conversation's turns: by number, those without one first, then by role and text."""
    return [F.col(c) for c in ("conv_id", "turn", "role", "opening", "digest")]


def _prepared(turns: DataFrame) -> DataFrame:
    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), empty).alias("role"), F.coalesce(F.col("text").cast("string"), empty).alias("text"))
    whole = F.concat_ws("\n", F.coalesce(F.col("conv_id").cast("string"), empty), F.length("role"), "role", "text")
    return rows.withColumns({"opening": F.substring("text", 1, 32), "digest": F.unhex(F.md5(whole))})


def _blocks(rows: DataFrame) -> DataFrame:
    """Every conversation in blocks of turns: ``conv_id``, ``block``, ``turns`` as in :func:`_arcs` and ``first``, its first row."""
    trimmed = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    fault = F.when(trimmed == "", "b").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "t").otherwise(" ")
    initial = F.substring("role", 1, 1)
    light = rows.select("conv_id", "turn", "role", "opening", "digest", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"))
    numbered = assign_keys(light, _in_order(light), out="n")
    again = stored(numbered.groupBy("digest").agg(F.min("n").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "repeated_turns")
    marked = join_measured(numbered, again, ["digest"], "left").withColumn(
        "fault", F.when((F.col("fault") != "b") & (F.col("n") > F.col("first")), "d").otherwise(F.col("fault")))
    block = F.expr(f"n div {BLOCK}").alias("block")
    grouped = marked.groupBy("conv_id", block).agg(
        F.sort_array(F.collect_list(F.struct("n", F.concat("initial", "fault").alias("turn")))).alias("turns"),
        F.min(F.struct("n", "turn", "role", "opening", "digest")).alias("first"))
    return stored(grouped.select("conv_id", "block", F.array_join("turns.turn", "").alias("turns"), "first"), "conversation_blocks")


PLAN = ["conv_id", "block", "turns", "first"]


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost from each state after a block to the end of its conversation. A conversation's blocks come last one first."""
    current, togo = object(), ENDING
    for batch in batches:
        rows, last = [], []
        for conv, costs in zip(batch.column("conv_id").to_pylist(), batch.column("costs").to_pylist()):
            last.append(conv != current)
            if last[-1]:
                current, togo = conv, ENDING
            rows.append([t - min(togo) for t in togo])
            togo = tuple(min(costs[4 * s + t] + togo[t] for t in range(4)) for s in range(4))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in PLAN), pa.array(last), pa.array(rows, pa.list_(pa.int64()))], names=[*PLAN, "last", "ending"])


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each block for the state in which the one before it ends. A conversation's blocks come first one first."""
    current, state = object(), START
    for batch in batches:
        edits = []
        for conv, each in zip(batch.column("conv_id").to_pylist(), batch.column("edits").to_pylist()):
            if conv != current:
                current, state = conv, START
            made, end = each[state].split(":")
            edits.append(made)
            state = int(end)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in (*PLAN, "last")), pa.array(edits, pa.string())], names=[*PLAN, "last", "edits"])


def _with_edits(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``edits``, the letters of the cheapest edits. Costs and edits are found block by block; only the
    few numbers that pass from one block to the next go through a conversation in order."""
    plan = f"conv_id long, block long, turns string, first {blocks.schema['first'].dataType.simpleString()}, last boolean"

    @F.pandas_udf("array<long>")
    def costs(turns: pd.Series) -> pd.Series:
        return turns.map(block_costs)

    @F.pandas_udf("array<string>")
    def edits(turns: pd.Series, ending: pd.Series) -> pd.Series:
        return pd.Series([["{}:{}".format(*block_edits(t, tuple(e.tolist()), s)) for s in range(4)] for t, e in zip(turns, ending)], dtype=object)

    priced = blocks.withColumn("costs", costs("turns")).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block"))
    ended = priced.mapInArrow(_endings, f"{plan}, ending array<long>")
    # Dealt anew, so that the blocks of one long conversation are not solved by one task.
    solved = ended.repartition("conv_id", "block").withColumn("edits", edits("turns", "ending"))
    return solved.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        _chosen, f"{plan}, edits string")


EDITS = pa.schema([
    ("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()), ("was", pa.string()), ("role", pa.string()), ("text", pa.string())])
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated", " ": None}


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit. A block's edits come before its turns, so that each turn takes its own from a queue."""
    current, state, queue = object(), START, deque()
    for batch in batches:
        rows = []

        def insert(edits: str) -> None:
            nonlocal state
            for _ in edits:
                state = NEEDED[state]
                rows.append({"conv_id": current, "edit": "I", "role": NAMES[state], "text": ""})

        for conv, turn, role, text, turns, edits, last in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "turns", "edits", "last"))):
            if conv != current:
                current, state = conv, START
            if edits is not None:
                queue.extend(zip(re.findall("I*[DKR]", edits), turns[::2], turns[1::2], [False] * (len(turns) // 2 - 1) + [last]))
                continue
            made, initial, fault, ends = queue.popleft()
            insert(made[:-1])
            row = {"conv_id": conv, "edit": made[-1], "turn": turn, "fault": FAULTS[fault], "was": role, "role": role, "text": text}
            if made[-1] == "K":
                state = AFTER[state, initial]
            elif made[-1] == "R":
                state = NEEDED[state]
                row["role"] = NAMES[state]
            rows.append(row)
            if ends:
                insert("I" * (ENDING[state] // INSERT))
        yield pa.RecordBatch.from_pylist(rows, schema=EDITS)


def repair_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that turn every conversation into answered questions, one row per edit, in order.

    A repaired conversation is empty, or an optional system turn and then user and assistant in turn.
    ``edit`` is K (keep, costs nothing), R (give the turn the other ``role``, 2), D (delete, 3) or I
    (insert a turn without text, 2). Blank turns and those whose role and text came before must go; a
    truncated turn, whose text does not end in ``.``, ``!`` or ``?``, costs 1 more unless it goes. Of equally cheap
    repairs the one whose edits come first in the alphabet is taken. ``turn``, ``fault`` (blank, duplicate,
    truncated or null) and ``was`` tell of the turn as it came. The rows other than D are the repaired conversation.

    Turns go by number, those without one first, equal numbers by role and text; repeated rows all
    take part. A null role or text is empty, rows with a null ``conv_id`` are one conversation, other columns are not read, and an
    empty table gives no rows. Rows of a conversation come back next to each other; they are streamed, so
    its length needs no memory.
    """
    ship_to_executors(turns.sparkSession)
    rows = _prepared(turns)
    found = stored(_with_edits(_blocks(rows)), "conversation_edits")
    plans = found.select("conv_id", "first.turn", "first.role", "first.opening", "first.digest", F.lit(None).cast("string").alias("text"), "block", "turns", "edits", "last")
    both = plans.unionByName(rows, allowMissingColumns=True)
    # Nulls sort first: a plan has a block and a turn has none.
    return both.repartition("conv_id").sortWithinPartitions(*_in_order(both), F.asc_nulls_last("block")).mapInArrow(
        _edited, "conv_id long, edit string, turn long, fault string, was string, role string, text string")


REPAIRS = pa.schema([
    ("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string())])
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


class _Repair:
    """Counts and digests of one conversation, taken edit by edit."""

    def __init__(self, conv: int | None):
        self.row = dict.fromkeys(REPAIRS.names, 0) | {"conv_id": conv}
        self.audit, self.text = [], hashlib.sha256()
        self.before, self.turn, self.kept = None, None, False

    def add(self, edit: str, turn: int | None, fault: str | None, was: str, role: str, text: str) -> None:
        row = self.row
        self.audit.append(edit)
        row["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if fault:
            row[fault] += 1
        if edit != "D":
            self.text.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept = True
        if edit == "I":
            return
        row["illegal"] += self.before is not None and self.before + was[:1] not in ("su", "ua", "au")
        self.before = was[:1]
        if turn is not None:
            row["gaps"] += max(turn - self.turn - 1, 0) if self.turn is not None else 0
            self.turn = turn

    def ended(self) -> dict:
        return self.row | {"audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What :func:`repair_edits` finds and does in each of ``conversations`` (``conv_id``), one row each.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours whose roles
    do not follow each other, ``cost`` the price of all edits, whose letters ``audit`` holds. ``repaired_sha256`` is taken of the
    repaired turns, ``role:text`` joined by newlines. A conversation without turns has zeros and an empty repair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            done = []
            for conv, *edit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "turn", "fault", "was", "role", "text"))):
                if one is None or conv != one.row["conv_id"]:
                    if one:
                        done.append(one.ended())
                    one = _Repair(conv)
                one.add(*edit)
            yield pa.RecordBatch.from_pylist(done, schema=REPAIRS)
        if one:
            yield pa.RecordBatch.from_pylist([one.ended()], schema=REPAIRS)

    found = repair_edits(turns).mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in REPAIRS.names[1:7]]
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

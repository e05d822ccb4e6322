"""Word loops against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import periods


def plain_runs(words: list, shortest: int, repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(shortest, repeats * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((*place, period) for place, period in found.items())


def looping(rng: random.Random, size: int) -> list[int]:
    """Words in which pieces of 1 to 130 words repeat up to six times, from few or many different words."""
    out: list[int] = []
    while len(out) < size:
        kinds = rng.choice([1, 2, 3, 50])
        unit = [rng.randrange(kinds) for _ in range(rng.randint(1, 130))]
        out += (unit * 6)[:int(len(unit) * rng.uniform(1, 6))]
        out += [rng.randrange(kinds) for _ in range(rng.randint(0, 40))]
    return out


@pytest.mark.parametrize(("shortest", "repeats"), [(24, 3), (1, 3), (5, 4)])
def test_runs_equal_a_search_of_all_periods(shortest, repeats):
    rng = random.Random(shortest)
    total = 0
    for _ in range(60):
        texts = [looping(rng, rng.choice([0, 3, 90, 700])) for _ in range(rng.randint(0, 5))]
        sizes = np.array([len(t) for t in texts], np.int64)
        text, runs = periods.runs_of(sizes, np.array([w for t in texts for w in t], np.int64), shortest, repeats)
        want = [plain_runs(t, shortest, repeats) for t in texts]
        assert [list(map(tuple, runs[text == i].tolist())) for i in range(len(texts))] == want
        total += sum(map(len, want))
    assert total > 100


def test_documents_lose_all_but_the_first_period(spark):
    rng = random.Random(4)
    long = [f"u{i}" for i in range(4000)]
    rows = [
        (1, "a b\tc " * 9), (2, None), (3, " \n"), (4, "x " * 23), (5, "x " * 24 + " y"), (5, "x " * 24 + " y"),
        (None, "né ou " * 20), (7, " ".join(long * 3 + ["end"])), (8, "\n".join(f"w{w}" for w in looping(rng, 2000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("x")).withColumn("period", F.lit(1))
    got = sorted(map(tuple, periods.without_loops(docs).collect()), key=str)
    want = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert [(i, [tuple(r) for r in runs], t) for i, runs, t in got] == sorted(want, key=str)
    texts = {i: t for i, _, t in want}
    assert texts[1] == "a b c" and texts[5] == "x  y" and texts[7] == " ".join([*long, "end"]) and texts[2] == ""

    digests = {r.doc_id: r for r in periods.loop_digests(docs).collect()}
    assert (digests[2].n_runs, digests[2].start, digests[2].exponent_milli) == (0, None, None)
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(digests[7])[1:6] == (1, 0, 12000, 4000, 3000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"0,27,3\n").hexdigest()
    best = max(next(w for w in want if w[0] == 8)[1], key=lambda r: (r[1] / r[2], -r[0], -r[2]))
    assert tuple(digests[8])[2:5] == best
    assert periods.loop_digests(docs.limit(0)).count() == 0

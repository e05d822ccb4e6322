"""Sketches of versions against sets of paragraphs. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from bizlens.llm import versions


def paragraphs(text: str | None) -> set[str]:
    return set(re.findall(versions.PARAGRAPH, text or ""))


def likeness(a: set, b: set) -> float:
    return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)

    def sentence() -> str:
        return " ".join(f"w{rng.randrange(9000)}" for _ in range(rng.randint(1, 12))) + rng.choice([".", "!\n", "?", "\n"])

    texts = [" ".join(sentence() for _ in range(rng.choice([1, 3, 20, 60]))) for _ in range(60)]
    changed = []
    for text in texts:
        parts = re.split(r"(?<=[.!?\n])", text)
        for _ in range(rng.choice([0, 1, 5])):
            parts[rng.randrange(len(parts))] = sentence()
        changed.append("".join(parts))
    long = "".join(f"Sentence {i}. " for i in range(20_000))
    more = [(None, None, "a. b."), ("", None, None), ("one", "one", "two"), ("é. " * 9, "é.", ""), (long, long.replace("9", "nine"), long + "More."), ("x" * 5000, "x" * 4999, "...")]
    return [(i, *r) for i, r in enumerate([*zip(texts, changed, texts[1:] + texts[:1]), *more])] + [(3, texts[3], changed[3], None), (None, "a.", "a.", "a.")]


def test_likeness_equals_that_of_the_paragraph_sets(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string").withColumns(
        {"next": versions.paragraph_digests("next"), "row": F.lit("x"), "a": F.lit(1)}).repartition(5)
    got = versions.compare_versions(docs).collect()
    assert len(got) == len(rows)
    want = {(i, len(a or ""), hashlib.sha256((b or "").encode()).hexdigest(), round(likeness(paragraphs(a), paragraphs(b)), 9), round(likeness(paragraphs(a), paragraphs(c)), 9))
            for i, a, b, c in rows}
    assert {(r.doc_id, r.n_chars, r.edited_sha256, round(r.near_edited, 9), round(r.near_next, 9)) for r in got} == want
    texts = {}
    for i, a, b, _ in rows:
        texts.setdefault(frozenset(paragraphs(a)), set()).update(r.fingerprint for r in got if r.doc_id == i)
        texts.setdefault(frozenset(paragraphs(b)), set()).update(r.edited_fingerprint for r in got if r.doc_id == i and r.edited_sha256 == hashlib.sha256((b or "").encode()).hexdigest())
    assert all(len(prints) == 1 for prints in texts.values()) and len({p for ps in texts.values() for p in ps}) == len(texts)
    assert versions.compare_versions(docs.limit(0)).count() == 0


def test_differences_are_told_by_side(spark):
    lists = [(1, list(range(300)), list(range(250, 320))), (2, [5], [5]), (3, [], list(range(9)))]
    pairs = spark.createDataFrame(lists, "id long, a array<long>, b array<long>")
    digests = {c: F.expr(f"transform({c}, d -> {versions._checked('xxhash64(d)')})") for c in "ab"}
    got = {r.id: (r.only_a, r.only_b) for r in versions.differences(pairs.withColumns(digests), ["id"]).collect()}
    assert got == {1: (250, 20), 2: (0, 0), 3: (0, 9)}

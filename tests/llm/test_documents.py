"""Operators that group, cut or keep documents, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bizlens.llm import common, components, decontamination, mixing, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    out = []
    for i in range(words):
        out.append(f"w{int(vocabulary * rng.random() ** 2)}")
        if i % 11 == 10:
            out[-1] += "\n"
    return " ".join(out).replace("\n ", "\n")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Unrelated texts with exact copies, near copies, nulls, blanks and a very long one."""
    rng = random.Random(5)
    out: list[str | None] = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    for i in range(0, 30, 3):
        words = out[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        out += [out[i], " ".join(words)]
    return out + [None, "", " \n\t ", "one", "ONE", "Élan élan", prose(rng, 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def closure(nodes, linked) -> dict:
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = closure({n for e in edges for n in e}, edges)
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: want[n] for n in linked}


def test_star_edges_keep_components():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 200, 150), rng.integers(0, 200, 150)
    x, y = components.star_edges(a, b)
    nodes = set(a.tolist()) | set(b.tolist())
    assert closure(nodes, zip(x.tolist(), y.tolist())) == closure(nodes, list(zip(a.tolist(), b.tolist())))
    assert len(x) < len(nodes)


def plain_fingerprint(text: str | None, k: int) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, texts):
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 8]
    want = closure(prints, links)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, 3, 8).collect()}
    assert {i: r.fp % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == want
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs, 3, 8).collect()}
    assert kept == {i for i in want if want[i] == i}


def test_large_tiles_are_dealt_over_blocks(spark):
    rng = random.Random(1)
    prints = sorted({(0xFFFF0000FFFF0000 ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))) for _ in range(150)})
    signed = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)]
    edges = simhash.fingerprint_links(spark.createDataFrame(signed, "fp long, rep long"), 2, tile_rows=7).collect()
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    assert closure(range(len(prints)), [(e.a, e.b) for e in edges]) == closure(range(len(prints)), links)


def repeated(texts, similarity=0.8) -> dict[int, set[int]]:
    seen, out = [], {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").lower().split("\n")):
            words = set(line.split())
            if words and any(len(words & s) >= similarity * len(words | s) - 1e-9 for s in seen):
                out.setdefault(i, set()).add(n)
            if words:
                seen.append(words)
    return out


def test_benchmark_passages_with_changed_words(spark):
    rng = random.Random(9)
    items = [" ".join(f"b{rng.randrange(900)}" for _ in range(n)) for n in (16, 25, 40, 60)]
    fill = lambda n: " ".join(f"f{rng.randrange(900)}" for _ in range(n))
    changed = items[2].split(" ")
    changed[5], changed[14], changed[30] = "x", "y", "z"
    rows = [
        (0, f"{fill(30)} {items[0].upper()} {fill(9)}"), (1, items[1]), (2, f"{fill(500)} {' '.join(changed)}"),
        (3, " ".join(items[3].split(" ")[20:45])), (4, fill(300)), (5, " ".join(items[1].split(" ")[:7]) + " " + fill(40)),
        (6, None), (7, ""), (8, "two words"), (9, items[1]), (9, items[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("seed", F.lit(1)).withColumn("hits", F.lit(1))
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(8, None), (9, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (9, 1)}
    clean = decontamination.without_benchmark(docs, bench)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {4, 5, 6, 7, 8}
    plan = clean._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def shares(sizes: dict, weights=(1, 2, 3)) -> dict:
    """Targets by filling up step by step."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_}
        target |= {s: 3 * sizes[s] for s in full}
        open_ -= full


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 90)), rng.choice(["a"] * 9 + ["B", "é", None])) for i in range(900)] + [(900, None, "a"), (901, "x", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, block_words=4).collect()
    sizes: dict = {}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] or "").split())
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(p.end - p.start for p in r.parts)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = shares(sizes)
    for source, target in want.items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert mine[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in mine) - target) <= max(4, 0.01 * target)
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(7), block_words=4).collect()}
    assert again == {r.doc_id: r.taken for r in got}


def test_small_source_in_a_large_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 300)
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three four five").alias("text"), F.when(F.col("id") < 300, "small").otherwise("large").alias("source"))
    row = mixing.mix(docs).where("source = 'small'").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).first()
    assert row.target == 3 * 300 * 5 and row.taken >= 0.99 * row.target


def test_apportionment_equals_one_seat_at_a_time(spark):
    rng = random.Random(4)
    for blocks, n in ((57, 9), (400, 31), (13, 20)):
        raw = [rng.random() ** 3 for _ in range(n)]
        part = [x / sum(raw) * blocks for x in raw]
        seats = [0] * n
        for _ in range(blocks):
            best = max(range(n), key=lambda i: (part[i] / (2 * seats[i] + 1), -i))
            seats[best] += 1
        cells = spark.createDataFrame([(i, p, 10**6) for i, p in enumerate(part)], "id long, share double, most long")
        assert [r.quota for r in mixing.apportion(cells, blocks, ["id"]).orderBy("id").collect()] == seats


def test_mixed_texts_hold_the_words_taken(spark):
    rng = random.Random(8)
    rows = [(i, " \n" * (i % 2) + prose(rng, rng.randint(1, 60)), "ab"[i % 7 == 0], i) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    taken = {r.doc_id: r for r in mixing.mix(docs.drop("size")).collect()}
    out: dict[int, list[str]] = {}
    for r in mixing.mixed_documents(docs).collect():
        assert r.size == r.doc_id
        out.setdefault(r.doc_id, []).append(r.text)
    for i, row in taken.items():
        words = rows[i][1].split()
        assert sorted(t.split() for t in out.get(i, [])) == sorted(words[p.start:p.end] for p in row.parts)


def test_joins_agree_whatever_the_size(spark, monkeypatch):
    left = spark.range(100).withColumn("k", F.col("id") % 7)
    right = common.stored(spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v")), "side")
    small = sorted(map(tuple, common.join_measured(left, right, ["k"], "left").collect()), key=str)
    monkeypatch.setattr(common, "BROADCAST_BYTES", 0)
    assert sorted(map(tuple, common.join_measured(left, right, ["k"], "left").collect()), key=str) == small

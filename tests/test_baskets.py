"""Pair counts and recommendations against brute force over small baskets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bizlens.operators import baskets, joins
from bizlens.plans import retail


@pytest.fixture(scope="module")
def orders() -> list[tuple]:
    rng = random.Random(6)
    out = []
    for order in range(250):
        customer = "wholesale" if order % 3 == 0 else f"c{rng.randrange(40)}"
        for item in {int(60 * rng.random() ** 2) for _ in range(rng.randint(1, 6))} | ({0} if rng.random() < 0.4 else set()):
            out.append((customer, order, item))
    out += [("twin a", 900, 3), ("twin a", 900, 5), ("twin b", 901, 5), ("twin b", 902, 3), ("alone", 903, 99), (None, 904, 3), (None, 904, 4)]
    return out + out[:20]


def plain(orders: list[tuple], k: int) -> set[tuple]:
    held: dict = {}
    bought: dict = {}
    for customer, order, item in orders:
        held.setdefault(order, set()).add(item)
        bought.setdefault(customer, set()).add(item)
    together = Counter(pair for items in held.values() for a, b in combinations(sorted(items), 2) for pair in ((a, b), (b, a)))
    out = set()
    for customer, mine in bought.items():
        scores = Counter()
        for (a, b), n in together.items():
            if a in mine and b not in mine:
                scores[b] += n
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:k]
        out |= {(customer, rank, item, score) for rank, (item, score) in enumerate(best, 1) if customer is not None}
    return out


@pytest.mark.parametrize(("block_counts", "slice_rows", "k"), [(baskets.BLOCK_COUNTS, baskets.SLICE_ROWS, 10), (300, 40, 3)])
def test_recommendations_equal_brute_force_however_they_are_cut(spark, orders, block_counts, slice_rows, k):
    rows = spark.createDataFrame(orders, "customer string, basket long, item long").repartition(5)
    together = joins.stored(baskets.pair_counts(rows.select("basket", "item").distinct(), "basket", block=2), "together")
    got = baskets.recommend(rows, "customer", together, k, block_counts, slice_rows).collect()
    assert {tuple(r) for r in got} == plain(orders, k) and len(got) == len(plain(orders, k))
    mine = {c: [tuple(r)[1:] for r in sorted(got) if r.customer == c] for c in ("twin a", "twin b", "alone")}
    assert mine["twin a"] == mine["twin b"] != [] and mine["alone"] == []


def test_counts_are_not_copied_more_often_as_purchases_grow():
    assert baskets.slice_count(100_000, 1) == 5 and baskets.slice_count(0, 1) == 1
    assert baskets.slice_count(2_000_000, 1) == baskets.slice_count(40_000_000, 1) == baskets.CELLS
    assert baskets.slice_count(40_000_000, 30) == 10


def test_no_orders_give_no_recommendations(spark):
    lines = spark.createDataFrame([("c", None, "p"), ("c", "o", None)], "customer_id string, order_id string, product_name string")
    assert retail.recommendations(lines).count() == 0
    assert retail.recommendations(lines.limit(0)).count() == 0


def test_size_of_rows_counts_texts_and_lists(spark):
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 5000).alias("text"), F.array_repeat(F.lit(1), 100).alias("items"))
    assert not joins.is_small(rows, 500_000) and joins.is_small(rows, 1_000_000) and joins.is_small(rows.limit(0), 0)

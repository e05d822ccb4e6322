"""Items bought together: coded baskets, pair counts and recommendations from them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.joins import join_small, stored
from bizlens.operators.keys import assign_keys
from bizlens.session import ship_to_executors

#: Items of one basket that are paired with each other in one row's work.
BLOCK = 100
#: Pair counts and rows of purchase sets in one cell of the product behind recommendations, and scores held at once.
BLOCK_COUNTS = 4_000_000
SLICE_ROWS = 20_000
#: Cells that are enough to keep a cluster busy. More are only made for slices of over ``MOST_ROWS`` rows, since each slice takes a copy of the counts.
CELLS, MOST_ROWS = 48, 4_000_000
CHUNK = 4_000_000


def code_items(rows: DataFrame, item: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a number ``item`` in place of the column named ``item``, stored, and the table of ``item`` numbers and ``name``.

    Numbers follow the binary order of the names, so that ties are broken alike by either. Rows without an item are left out.
    """
    rows = rows.filter(F.col(item).isNotNull())
    names = stored(assign_keys(rows.select(F.col(item).alias("name")).distinct(), ["name"], out="item"), "items")
    coded = join_small(rows.withColumnRenamed(item, "name"), names, ["name"]).drop("name")
    return stored(coded, "coded_items"), names


def pair_counts(baskets: DataFrame, basket: str, block: int = BLOCK) -> DataFrame:
    """``a``, ``b`` and ``together``: in how many baskets two items ``a < b`` occur both.

    ``baskets`` has one row for each ``basket`` and ``item``. Each basket is cut into blocks of about ``block``
    items: a block yields its own pairs, and each two blocks of one basket the pairs between them. Most baskets
    are one block; a very wide one is spread over many tasks.
    """
    sizes = baskets.groupBy(basket).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    parts = baskets.join(sizes, basket).groupBy(
        basket, "blocks", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int").alias("part")).agg(F.sort_array(F.collect_list("item")).alias("items"))
    own = parts.select(F.explode("items").alias("a"), "items").select("a", F.explode(F.filter("items", lambda y: y > F.col("a"))).alias("b"))
    wide = parts.filter("blocks > 1")
    later = wide.select(basket, F.col("part").alias("later"), F.col("items").alias("others"))
    between = wide.join(later, basket).filter("later > part").select(F.explode("items").alias("x"), "others").select("x", F.explode("others").alias("y"))
    pairs = own.unionByName(between.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


class _Block:
    """The counts between all items and those of one block of columns, grown from rows and then used as a sparse matrix."""

    def __init__(self) -> None:
        self.rows: list[np.ndarray] = []
        self.a = None

    def add(self, a: np.ndarray, b: np.ndarray, together: np.ndarray) -> None:
        self.rows.append(np.stack([a, b, together]))

    def ready(self) -> None:
        if self.a is None:
            a, b, self.together = np.concatenate(self.rows, axis=1) if self.rows else np.empty((3, 0), np.int64)
            order = np.argsort(a, kind="stable")
            self.a, self.together = a[order], self.together[order]
            self.columns, self.b = np.unique(b[order], return_inverse=True)

    def best(self, sets: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Set, item and score of the ``k`` best columns of each set. ``sets`` comes in groups, one row per item."""
        self.ready()
        width = len(self.columns)
        starts = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1]])
        found = [np.empty((3, 0), np.int64)]
        per_chunk = max(1, CHUNK // max(width, 1))
        for first in range(0, len(starts) if width else 0, per_chunk):
            some = starts[first:first + per_chunk]
            end = starts[first + per_chunk] if first + per_chunk < len(starts) else len(sets)
            mine = items[some[0]:end]
            row = np.repeat(np.arange(len(some)), np.diff(np.r_[some, end]))
            low, high = np.searchsorted(self.a, mine), np.searchsorted(self.a, mine, side="right")
            sizes = high - low
            at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.bincount(np.repeat(row, sizes) * width + self.b[at], self.together[at], len(some) * width).astype(np.int64).reshape(-1, width)
            place = np.minimum(np.searchsorted(self.columns, mine), width - 1)
            owned = self.columns[place] == mine
            scores[row[owned], place[owned]] = 0
            # One number per column holds the score and, for ties, the earlier item first.
            ranked = scores * width + np.arange(width)[::-1]
            top = np.argpartition(-ranked, min(k, width) - 1, axis=1)[:, :k]
            value = np.take_along_axis(scores, top, axis=1)
            r, c = np.nonzero(value)
            found.append(np.stack([sets[some][r], self.columns[top[r, c]], value[r, c]]))
        return tuple(np.concatenate(found, axis=1))


def _scored(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come by cell; of each cell first the counts and then the sets. A set may go on in the next batch."""
    cell, block, rest = None, None, np.empty((2, 0), np.int64)

    def result(sets: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in block.best(sets[0], sets[1], k)], names=["set", "item", "score"])

    for batch in batches:
        cells, sets, a, b, together = (pc.fill_null(batch.column(c), -1).to_numpy() for c in ("cell", "set", "a", "b", "together"))
        cuts = np.r_[0, np.flatnonzero(cells[1:] != cells[:-1]) + 1, len(cells)]
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if i == j:
                continue
            if cells[i] != cell:
                if rest.shape[1]:
                    yield result(rest)
                cell, block, rest = cells[i], _Block(), np.empty((2, 0), np.int64)
            counts = i + int(np.searchsorted(sets[i:j], 0))
            if counts > i:
                block.add(a[i:counts], b[i:counts], together[i:counts])
            rest = np.concatenate([rest, np.stack([sets[counts:j], a[counts:j]])], axis=1)
            if rest.shape[1]:
                whole = int(np.searchsorted(rest[0], rest[0, -1]))
                if whole:
                    yield result(rest[:, :whole])
                    rest = rest[:, whole:]
    if rest.shape[1]:
        yield result(rest)


def slice_count(rows: int, blocks: int, slice_rows: int = SLICE_ROWS) -> int:
    """Slices to cut ``rows`` rows of purchase sets into, where the counts have ``blocks`` blocks."""
    return max(min(-(-rows // slice_rows), -(-CELLS // max(blocks, 1))), -(-rows // MOST_ROWS), 1)


def recommend(purchases: DataFrame, customer: str, together: DataFrame, k: int,
              block_counts: int = BLOCK_COUNTS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``customer``, ``rank``, ``item`` and ``score``: the ``k`` items most often bought together with those of each customer.

    ``purchases`` holds rows of ``customer`` and ``item``, ``together`` the stored result of :func:`pair_counts`. The score of
    an item adds up its counts with all items that the customer has; those are not recommended, nor
    is anything never bought with them. Customers with equal purchases are scored once, told by two
    independent hashes of the whole set.

    This is a product of two sparse matrices. It is cut into cells: columns of the counts with about ``block_counts``
    entries by slices of the sets with ``slice_rows`` rows or more (see :func:`slice_count`). A cell holds its counts and reads
    its sets one after the other, so its memory is bounded however popular an item is. It gives its ``k`` best columns per set.
    """
    ship_to_executors(purchases.sparkSession)
    owned = stored(purchases.select(customer, "item").filter(F.col(customer).isNotNull()).distinct(), "purchases")
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"h{seed}") for seed in (1, 2)]
    customers = stored(owned.groupBy(customer).agg(F.count("*").alias("size"), *hashes), "purchase_sets")
    same = ["size", "h1", "h2"]
    sets = stored(customers.groupBy(*same).agg(F.min(customer).alias(customer)).withColumn("set", F.monotonically_increasing_id()), "distinct_purchase_sets")
    items = stored(join_small(owned, sets.select(customer, "set"), [customer]).select("set", "item"), "set_items")
    blocks = max(-(-2 * together.count() // block_counts), 1)
    slices = slice_count(items.count(), blocks, slice_rows)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    both = together.select("a", "b", "together").unionByName(together.select(F.col("b").alias("a"), F.col("a").alias("b"), "together"))
    counts = both.withColumn("slice", every(slices)).withColumn("block", F.pmod(F.xxhash64("b"), F.lit(blocks)))
    wanted = items.select("set", F.col("item").alias("a"), every(blocks).alias("block")).withColumn("slice", F.pmod(F.xxhash64("set"), F.lit(slices)))
    cells = counts.unionByName(wanted, allowMissingColumns=True).withColumn("cell", F.col("block") * slices + F.col("slice"))
    best = cells.repartition(blocks * slices, "cell").sortWithinPartitions("cell", "set").select("cell", "set", "a", "b", "together").mapInArrow(
        lambda batches: _scored(batches, k), "set long, item long, score long")
    order = Window.partitionBy("set").orderBy(F.desc("score"), "item")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return customers.join(sets.drop(customer), same).join(ranked, "set").select(customer, "rank", "item", "score")

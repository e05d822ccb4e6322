"""Near-duplicate vectors by sorted projection passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import join_measured, read, stored
from bizlens.llm.components import connected_components, star_edges
from bizlens.session import ship_to_executors

#: Neighbours in sorted order that a vector is compared with, at least, in each pass.
WINDOW = 64
#: Random hashes, one bit each, that make up a sort key.
KEY_BITS = 62
#: Share of the links at the threshold itself that the passes together are laid out to find; closer ones exceed it.
RECALL = 0.99
#: Vectors of one component that a task holds while all others of the component pass by.
BLOCK_ROWS = 4096


def passes_needed(rows: int, similarity: float, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair at ``similarity`` has met with probability ``recall`` among ``rows`` vectors.

    Two vectors surely meet when the leading bits that tell windows apart agree. A random hyperplane
    parts them with probability angle / pi.
    """
    bits = max(1.0, math.log2(max(2, rows) / window))
    met = (1 - math.acos(min(1.0, similarity)) / math.pi) ** bits
    return 1 if met >= recall else math.ceil(math.log(1 - recall) / math.log(1 - met))


def _planes(length: int, passes: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, length]).normal(size=(length, passes * KEY_BITS))


def _pass_planes(number: int, passes: int, seed: int, length: int) -> np.ndarray:
    return _planes(length, passes, seed)[:, number * KEY_BITS:(number + 1) * KEY_BITS]


def _sort_keys(vectors: pd.Series, passes: int, seed: int) -> list[np.ndarray]:
    """For each vector the concatenated signs of random projections, one key per pass."""
    lengths = vectors.map(len).to_numpy()
    out: list[np.ndarray] = [np.empty(0, np.int64)] * len(vectors)
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        bits = (np.stack(vectors.iloc[at].to_list()).astype(np.float64) @ _planes(int(n), passes, seed) > 0).reshape(len(at), passes, KEY_BITS)
        for i, key in zip(at, bits @ (1 << np.arange(KEY_BITS - 1, -1, -1, dtype=np.int64))):
            out[i] = key
    return out


def _keys(passes: int, seed: int) -> Callable[..., Column]:
    @F.pandas_udf("array<long>")
    def keys(embedding: pd.Series) -> pd.Series:
        return pd.Series(_sort_keys(embedding, passes, seed), dtype=object)

    return keys


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # very large or small components would leave the range of squares
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _agreement(unit: np.ndarray, planes: np.ndarray, similarity: float) -> float:
    """How probably a random vector at ``similarity`` to ``unit`` lies on the same side of all ``planes``."""
    along = np.abs(unit @ planes)
    across = np.sqrt(np.maximum((planes**2).sum(axis=0) - along**2, 0) * max(0.0, 1 - similarity**2) / max(1, len(unit) - 1))
    return math.prod(math.erfc(-x / 2**0.5) / 2 for x in (similarity * along / np.maximum(across, 1e-300)).tolist())


def _neighbour_links(batches: Iterator[pd.DataFrame], similarity: float, window: int, planes: Callable[[int], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Verified links between rows near each other, with ``met`` 0; rows come sorted by label, length and key.

    Rows with a positive ``met`` hold label and length instead: there, a pair at ``similarity`` meets with this probability. It
    surely does when it agrees in one bit more than vectors a window apart. Where those are linked themselves, nothing is measured.
    """
    planes = cache(planes)
    step = min(window, max(WINDOW, (1 << 22) // window))
    key, before, before_id, before_key = None, None, None, None
    for rows in batches:
        label, length, ids = rows["label"].to_numpy(), rows["length"].to_numpy(), rows["vec_id"].to_numpy()
        sort_key = rows["key"].to_numpy()
        cuts = np.flatnonzero((np.diff(label) != 0) | (np.diff(length) != 0)) + 1
        found, measured = [], []
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            if i == j:
                continue
            if (label[i], length[i]) != key:
                key, before, before_id, before_key = (label[i], length[i]), np.empty((0, length[i])), np.empty(0, np.int64), np.empty(0, np.int64)
            unit = _unit(rows["embedding"].iloc[i:j])
            for s in range(0, j - i, step):
                here, here_id = unit[s:s + step], ids[i + s:min(j, i + s + step)]
                if len(before) == window and before[0] @ here[0] < similarity:
                    shared = KEY_BITS - int(before_key[0] ^ sort_key[i + s]).bit_length()
                    measured.append((label[i], length[i], _agreement(here[0], planes(int(length[i]))[:, :shared + 1], similarity)))
                near, near_id = np.concatenate([before, here]), np.concatenate([before_id, here_id])
                a, b = np.nonzero(here @ near.T >= similarity)
                apart = here_id[a] != near_id[b]
                if apart.any():
                    found.append(np.stack(star_edges(here_id[a[apart]], near_id[b[apart]])))
                before, before_id = near[-window:], near_id[-window:]
                before_key = np.concatenate([before_key, sort_key[i + s:min(j, i + s + step)]])[-window:]
        if found:
            a, b = star_edges(*np.concatenate(found, axis=1))
            yield pd.DataFrame({"a": a, "b": b, "met": 0.0})
        if measured:
            yield pd.DataFrame(measured, columns=["a", "b", "met"])


def _count_links(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """For each passing vector, how many vectors of the block before it link with it, itself included."""
    key, held, copies = None, [], []
    for rows in batches:
        component, block, passing = rows["component"].to_numpy(), rows["block"].to_numpy(), rows["passing"].to_numpy()
        cuts = np.flatnonzero((np.diff(component) != 0) | (np.diff(block) != 0) | (np.diff(passing) != 0)) + 1
        out = []
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            if i == j:
                continue
            if (component[i], block[i]) != key:
                key, held, copies = (component[i], block[i]), [], []
            unit = _unit(rows["embedding"].iloc[i:j])
            if not passing[i]:
                held.append(unit)
                copies.append(rows["copies"].to_numpy()[i:j])
            elif held:
                if len(held) > 1:
                    held, copies = [np.concatenate(held)], [np.concatenate(copies)]
                for s in range(0, j - i, 1024):
                    near = unit[s:s + 1024] @ held[0].T >= similarity
                    out.append(pd.DataFrame({"vec_id": rows["vec_id"].to_numpy()[i + s:min(j, i + s + 1024)], "links": near @ copies[0]}))
        if out:
            yield pd.concat(out)


def vector_groups(vectors: DataFrame, similarity: float = 0.93, window: int = WINDOW, seed: int = 0,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``n_links``, ``component_id``, ``kept``.

    Vectors of one label link when their cosine is at least ``similarity``. Each pass orders them by
    concatenated random hashes and compares each with its neighbours. How well the keys tell vectors
    apart is measured on the way, and labels that need it get more passes. The verified links of all
    passes are united into components, inside which the links of each vector are then counted exactly.
    Equal vectors are grouped first and count with their number, so copies cost nothing.

    Null vectors, zero vectors, those with null or non-finite components and those without a label
    link with nothing. Vectors of different length never link. Rows that repeat an id count as one
    vector and all come back; other columns are not read.
    """
    spark = vectors.sparkSession
    ship_to_executors(spark)
    sound = F.coalesce(
        F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: F.coalesce(x != 0, F.lit(False))), F.lit(False)) & F.col("vec_id").isNotNull()
    # Two hashes of 64 bits stand for the vector where it is compared for equality.
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"), sound.alias("sound")).withColumns(
        {"h1": F.xxhash64("embedding"), "h2": F.xxhash64(F.lit(seed + 1), "embedding")})
    same = ["label", "h1", "h2"]
    groups = stored(
        rows.where("sound").groupBy(*same).agg(
            F.min(F.struct("vec_id", "embedding")).alias("first"), F.count_distinct("vec_id").alias("copies"))
        .select(*same, "copies", "first.*", F.size("first.embedding").alias("length")), "vector_groups")
    largest = groups.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    passes = passes_needed(largest, similarity, window)
    order = ["label", "length", "key", "vec_id"]
    links: list[DataFrame] = []
    vectors_left = groups.select("vec_id", "label", "length", "embedding")
    while True:
        first = len(links)
        keyed = stored(vectors_left.withColumn("keys", _keys(passes, seed + first)("embedding")), "vector_keys")
        for i in range(passes):
            near = keyed.select("vec_id", "label", "length", "embedding", F.col("keys")[i].alias("key")).repartitionByRange(*order)
            find = partial(_neighbour_links, similarity=similarity, window=window, planes=partial(_pass_planes, i, passes, seed + first))
            found = near.sortWithinPartitions(*order).mapInPandas(find, "a long, b long, met double")
            links.append(stored(found, "vector_links").withColumn("pass", F.lit(first + i)))
        # Labels whose vectors crowd into few keys go on with wider windows; one that fits a window has been compared in full.
        crowded = stored(
            reduce(DataFrame.unionByName, links).where("met > 0").groupBy(F.col("a").alias("label"), F.col("b").cast("int").alias("length"), "pass")
            .agg(F.avg("met").alias("met")).groupBy("label", "length").agg(F.sum(F.log1p(-F.col("met"))).alias("missed"), F.max("pass").alias("last"))
            .where((F.col("missed") > math.log(1 - RECALL)) & (F.col("last") >= first)).select("label", "length"), "crowded_labels")
        if crowded.isEmpty():
            break
        vectors_left = join_measured(keyed.drop("keys"), crowded, ["label", "length"], "left_semi")
        passes, window = -(-passes // 4), window * 4
    components = stored(connected_components(reduce(DataFrame.unionByName, links).where("met = 0").select("a", "b")), "vector_components")

    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    members = join_measured(
        groups.select("vec_id", "copies", "embedding"),
        stored(components.join(sizes, "component").select(F.col("node").alias("vec_id"), "component", "blocks"), "vector_members"), ["vec_id"], "inner")
    held = members.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"), "passing": F.lit(False)})
    passing = members.withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "passing": F.lit(True)})
    counted = (
        held.unionByName(passing).repartition("component", "block").sortWithinPartitions("component", "block", "passing")
        .mapInPandas(lambda batches: _count_links(batches, similarity), "vec_id long, links long")
        .groupBy("vec_id").agg(F.sum("links").alias("links")))
    classes = stored(
        groups.select(*same, "vec_id", "copies").join(counted, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(*same, F.coalesce("links", "copies").alias("links"), F.coalesce("component", "vec_id").alias("component_id")), "vector_classes")
    found = join_measured(rows.drop("embedding"), classes, same, "left", 96)
    component = F.when(F.col("sound"), F.col("component_id")).otherwise(F.col("vec_id"))
    return found.select(
        "vec_id", F.when(F.col("sound"), F.col("links") - 1).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of links, its component and whether it is the one to keep."""
    return vector_groups(read(spark, tables_dir, "embeddings"))

"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import join_measured, read, stored
from bizlens.llm.components import connected_components, star_edges
from bizlens.session import ship_to_executors

#: A tile holds the fingerprints that have equal population counts in each of four 16-bit parts.
PARTS = 4
PART_BITS = 64 // PARTS
#: Fingerprints of one tile that a task holds at once; larger tiles are dealt over several tasks.
TILE_ROWS = 1 << 16
#: Fingerprint pairs compared in one numpy operation.
PAIRS_AT_ONCE = 1 << 21
#: Shingles hashed at once, so that a very long text needs no more memory than this many hashes.
SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of one text: a bit is set when more than half of the shingles' hashes set it.

    A-Z are lowered, words are runs without ASCII white space, shingles are joined by one space and
    hashed with XXH64 (seed 42). A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    first, last = starts[: len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(first), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(first[i:i + SHINGLES_AT_ONCE], last[i:i + SHINGLES_AT_ONCE])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed long) of every row."""
    ship_to_executors(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), of(F.col(text).cast("string")).alias("fp"))


def _compare(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within tiles; rows come sorted by tile and block, the fingerprints held before those passing by."""
    key, held_fp, held_rep = None, [], []
    for rows in batches:
        tile, block, passing = rows["tile"].to_numpy(), rows["block"].to_numpy(), rows["passing"].to_numpy()
        fp, rep = rows["fp"].to_numpy().view(np.uint64), rows["rep"].to_numpy()
        cuts = np.flatnonzero((np.diff(tile) != 0) | (np.diff(block) != 0) | (np.diff(passing) != 0)) + 1
        found: list[np.ndarray] = []
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            if i == j:
                continue
            if (tile[i], block[i]) != key:
                key, held_fp, held_rep = (tile[i], block[i]), [], []
            if not passing[i]:
                held_fp.append(fp[i:j])
                held_rep.append(rep[i:j])
                continue
            if not held_fp:
                continue
            if len(held_fp) > 1:
                held_fp, held_rep = [np.concatenate(held_fp)], [np.concatenate(held_rep)]
            step = max(1, PAIRS_AT_ONCE // len(held_fp[0]))
            for s in range(i, j, step):
                near = np.bitwise_count(fp[s:min(j, s + step), None] ^ held_fp[0][None, :]) <= radius
                v, h = np.nonzero(near)
                if len(v):
                    pairs = rep[s + v], held_rep[0][h]
                    found.append(np.stack(star_edges(*pairs)))
        if found:
            a, b = star_edges(*np.concatenate(found, axis=1))
            yield pd.DataFrame({"a": a, "b": b})


def fingerprint_links(reps: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all distinct fingerprints ``fp`` differing in at most ``radius`` bits.

    ``reps`` has one row per fingerprint with its representative ``rep``. Two fingerprints within the
    radius have population counts that differ by no more than it, summed over the parts, so each
    fingerprint only visits tiles that near; all other tile pairs are skipped, none of them can hold a
    link. A tile above ``tile_rows`` is dealt over several blocks and its visitors pass through each.
    """
    spark = reps.sparkSession
    ship_to_executors(spark)
    mask = (1 << PART_BITS) - 1
    # Counts are shifted by the radius and take eight bits each, so that a step never borrows from the next part.
    tile = sum(
        (F.shiftleft((F.bit_count(F.shiftrightunsigned("fp", p * PART_BITS).bitwiseAND(F.lit(mask))) + radius).cast("long"), 8 * p)
         for p in range(PARTS)), F.lit(0).cast("long"))
    steps = [sum(d << (8 * p) for p, d in enumerate(ds))
             for ds in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, ds)) <= radius]
    # Of two different tiles only the lower one visits the other.
    steps = [s for s in steps if s >= 0]
    placed = reps.select("fp", "rep", tile.alias("tile"))
    # At most 17^4 tiles exist, whatever the number of documents.
    large = placed.groupBy("tile").agg(F.count("*").alias("n")).where(F.col("n") > tile_rows).select(
        "tile", F.ceil(F.col("n") / tile_rows).cast("int").alias("blocks"))
    large = F.broadcast(stored(large, "large_tiles"))
    one = F.coalesce("blocks", F.lit(1))
    held = placed.join(large, "tile", "left").select(
        "tile", F.pmod(F.xxhash64("fp"), one).cast("int").alias("block"), F.lit(False).alias("passing"), "fp", "rep")
    visits = placed.select(F.explode(F.array(*[F.col("tile") + F.lit(s) for s in steps])).alias("tile"), "fp", "rep")
    visits = visits.join(large, "tile", "left").select(
        "tile", F.explode(F.sequence(F.lit(0), one - 1)).alias("block"), F.lit(True).alias("passing"), "fp", "rep")
    return (
        held.unionByName(visits).repartition("tile", "block").sortWithinPartitions("tile", "block", "passing")
        .mapInPandas(lambda batches: _compare(batches, radius), "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, radius: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest document that each document reaches by links.

    Two documents link when their fingerprints differ in at most ``radius`` bits. Documents without
    words share fingerprint 0 and link like any other; repeated rows come back as often as they are
    given, rows with a null id keep it and form no group of their own. Only ``doc_id`` and ``text`` are read, so further columns cannot
    clash. Equal fingerprints are grouped first and take part in the comparison once.
    """
    prints = stored(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    reps = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "fingerprint_groups")
    groups = connected_components(fingerprint_links(reps.where("rep is not null"), radius))
    reps = stored(reps.join(groups, reps.rep == groups.node, "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")), "fingerprint_classes")
    return join_measured(prints, reps, ["fp"], "left", 48).select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays.

    All columns stay as they are. Rows with a null id are kept. Of rows that repeat one id, all stay.
    """
    dropped = near_duplicates(docs, shingle_words, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return join_measured(docs, stored(dropped, "near_copies"), ["doc_id"], "left_anti", 32)


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint (three-word shingles, 16 hex digits) and group within 2 bits."""
    found = near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")

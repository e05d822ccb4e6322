"""Stretches of text that repeat themselves: word loops found by minimizers of many scales."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import byte_sizes, pieces
from bizlens.session import ship_to_executors

#: Periods up to this many words are found by comparing the text with itself at each distance.
SHORT = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD1342543DE82EF95


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _slide(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """Minimum or maximum of every window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:size - width], values[width - size:]) if size < width else values


def _stretches(words: np.ndarray, period: int, least: int) -> np.ndarray:
    """Start and length of the maximal stretches of ``least`` or more words that equal the word ``period`` before them."""
    equal = np.zeros(len(words) - period + 2, np.int8)
    equal[1:-1] = words[:-period] == words[period:]
    turns = np.flatnonzero(equal[1:] != equal[:-1])
    starts, lengths = turns[::2], turns[1::2] - turns[::2] + period
    long = lengths >= least
    return np.stack([starts[long], lengths[long]], axis=1)


def _seeds(words: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of equal neighbouring minimizers, scale by scale, for periods above ``SHORT``.

    A scale covers the periods from ``low`` to ``k`` words. It hashes all stretches of ``k`` words and
    takes the least hash of every window. ``k`` words at one place of a run recur first after
    exactly one period, and a run is long enough for a whole window to recur with them, so each
    run of a covered period gives a pair of equal minimizers at that distance.
    """
    up = np.cumprod(np.r_[np.uint64(1), np.full(len(words), BASE, np.uint64)], dtype=np.uint64)
    down = np.cumprod(np.r_[np.uint64(1), np.full(len(words), pow(BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum(_mixed(words.astype(np.uint64)) * up[:-1], dtype=np.uint64)]
    low = SHORT + 1
    while repeats * low <= longest:
        k = low * 4 // 3
        width = (repeats - 1) * low - k + 1
        hashes = _mixed((sums[k:] - sums[:-k]) * down[:len(sums) - k])
        edge = np.zeros(width - 1, np.uint64)
        least = _slide(np.r_[edge, _slide(hashes, width, np.minimum), edge], width, np.maximum)
        places = np.flatnonzero(hashes == least)
        order = np.argsort(hashes[places], kind="stable")
        places, values = places[order], hashes[places[order]]
        apart = np.diff(places)
        pairs = (values[1:] == values[:-1]) & (apart >= low) & (apart <= k)
        yield places[:-1][pairs], apart[pairs]
        low = k + 1


def runs_of(sizes: np.ndarray, words: np.ndarray, shortest: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs in texts given one after the other as word numbers, ``sizes`` words each.

    Returns the text of each run and its start, length and smallest period, in order of text, start and period.
    """
    # A number of its own ends each text, so that nothing is equal across two texts.
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    line = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    inside = np.ones(len(line), bool)
    inside[ends - 1] = False
    line[inside], line[~inside] = words, -1 - np.arange(len(sizes))
    found = []
    longest = int(sizes.max(initial=0))
    for period in range(1, min(SHORT, longest // repeats) + 1):
        some = _stretches(line, period, max(shortest, repeats * period))
        found.append(np.c_[np.searchsorted(ends, some[:, 0], side="right"), some, np.full(len(some), period)])
    seeds = [np.c_[np.searchsorted(ends, at, side="right"), apart] for at, apart in _seeds(line, longest, repeats)] if repeats * SHORT < longest else []
    for text, period in np.unique(np.concatenate(seeds), axis=0).tolist() if seeds else []:
        some = _stretches(line[starts[text]:ends[text]], period, max(shortest, repeats * period))
        found.append(np.c_[np.full(len(some), text), some[:, 0] + starts[text], some[:, 1], np.full(len(some), period)])
    runs = np.concatenate(found) if found else np.empty((0, 4), np.int64)
    # A run also repeats at multiples of its period; the smallest counts.
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, 1:3] != runs[:-1, 1:3]).any(axis=1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1]))]
    return runs[:, 0], np.c_[runs[:, 1] - starts[runs[:, 0]], runs[:, 2:]]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
LOOPS = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.string())])


def without_loops(docs: DataFrame, shortest: int = 24, repeats: int = 3) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` of every document, each run cut down to its first period.

    A run is a stretch of ``shortest`` or more words that repeats a period of words at least ``repeats``
    times (3 or more; the last time may be cut short) and cannot be extended. ``runs`` gives start (a word number from
    0), length and smallest period of each, by start, then period; runs may overlap. The words left
    are joined by one space. Whole texts are searched, however long the period. A null or blank text
    has no words and becomes empty; repeated rows each come back; other columns are not read.
    """
    if repeats < 3 or shortest < 1:
        raise ValueError("a run takes at least 3 repeats and one word")
    ship_to_executors(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for piece in pieces(byte_sizes(texts)):
                part = slice(piece.start, piece.stop - piece.start)
                # On bytes, split() goes by ASCII white space.
                split = [(t or b"").split() for t in texts.slice(part.start, part.stop).cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                numbers = pa.array([w for ws in split for w in ws], pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
                text, runs = runs_of(sizes, numbers, shortest, repeats)
                for t in np.unique(text).tolist():
                    keep = np.ones(len(split[t]), bool)
                    for start, length, period in runs[text == t].tolist():
                        keep[start + period:start + length] = False
                    split[t] = [split[t][i] for i in np.flatnonzero(keep).tolist()]
                bounds = pa.array(np.searchsorted(text, np.arange(len(split) + 1)).astype(np.int32))
                rows = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in range(3)], fields=list(RUN))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(part.start, part.stop), pa.ListArray.from_arrays(bounds, rows), pa.array([b" ".join(ws) for ws in split], pa.binary()).cast(pa.string())],
                    schema=LOOPS)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def loop_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run that repeats most often, and digests of all runs and of the text left."""
    found = without_loops(docs)
    # Products compare length / period exactly; of equal ones the earliest, then shortest period stays.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", most.alias("most"), "text").select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))

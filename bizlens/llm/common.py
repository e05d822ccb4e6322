"""Helpers shared by the corpus operators: tables on disk, joins by measured size, words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

#: A table is sent whole to every executor only when its rows, measured, take no more bytes than this.
BROADCAST_BYTES = 64 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared work folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_measured(df: DataFrame, table: DataFrame, on: list[str], how: str, row_bytes: int = 64) -> DataFrame:
    """Join ``df`` with a stored ``table``: broadcast when its rows fit ``BROADCAST_BYTES``, else by shuffle.

    Both ways give the same rows. ``row_bytes`` is the size of a row of ``table`` in memory.
    """
    small = table.count() * row_bytes <= BROADCAST_BYTES
    return df.join(F.broadcast(table) if small else table, on, how)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def pieces(sizes: np.ndarray, limit: int = 250_000) -> Iterator[slice]:
    """Parts of a batch whose ``sizes`` add up to at most ``limit``, or one large row, so that what a task makes of them stays small."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield slice(start, stop)
        start = stop


def text_pieces(texts: pd.Series, characters: int = 250_000) -> Iterator[slice]:
    """:func:`pieces` of a batch of texts by their number of characters."""
    return pieces(texts.str.len().fillna(0).to_numpy(), characters)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text of an Arrow column, 0 for nulls, without making Python strings of them."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)

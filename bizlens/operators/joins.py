"""Stored intermediate tables, and joins that broadcast a side only when its measured rows are small."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.session import work_dir

#: A table is sent whole to every executor only when its rows take no more bytes than this.
BROADCAST_BYTES = 64 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared work folder and read it back, so that later steps do not compute it again."""
    path = work_dir(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bytes(value: Column, kind: T.DataType) -> Column:
    """Bytes that a value takes in a row: 8, and the length of a text or list."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.aggregate(value, F.lit(0).cast("long"), lambda a, x: a + _bytes(x, kind.elementType)), F.lit(0)) + 8
    if isinstance(kind, T.StructType):
        total = F.lit(8)
        for field in kind.fields:
            total = total + _bytes(value[field.name], field.dataType)
        return total
    return F.lit(8)


def is_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Whether all rows of a stored ``table`` together take at most ``limit`` bytes, by their real lengths."""
    row = F.lit(16)
    for field in table.schema.fields:
        row = row + _bytes(F.col(f"`{field.name}`"), field.dataType)
    return (table.agg(F.sum(row.cast("long"))).first()[0] or 0) <= limit


def join_small(df: DataFrame, table: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``df`` with a stored ``table``, which is broadcast when :func:`is_small`. Either way gives the same rows."""
    return df.join(F.broadcast(table) if is_small(table) else table, on, how)

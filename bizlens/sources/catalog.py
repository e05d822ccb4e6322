"""Catalog tables: namespaces, typed Parquet tables and loads by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ident(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_table(spark: SparkSession, database: str, table: str, schema: T.StructType) -> str:
    """Create ``database`` (if absent) and a Parquet table with ``schema`` (if absent).

    Returns the qualified name. Parquet tables declare no keys; constraints are
    checked by the quality jobs instead.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    full = f"{database}.{table}"
    if not spark.catalog.tableExists(full):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {_ident(full)} ({cols}) USING parquet")
    return full


def append_rows(spark: SparkSession, table: str, df: DataFrame, replace: bool = False) -> None:
    """Insert ``df`` into ``table`` matching columns by name and casting to the table's types.

    Extra input columns are ignored; missing ones are written as null. With
    ``replace`` the load overwrites the table's rows, so a rerun of a load job
    leaves the same table.
    """
    target = spark.table(table).schema
    have = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields
    ]
    df.select(cols).write.insertInto(table, overwrite=replace)


def table_row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """(table_name, rows) for catalog tables, in the given order."""
    frames = [spark.table(t).agg(F.count("*").alias("rows")).select(
        F.lit(t.split(".")[-1]).alias("table_name"), "rows") for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Load-time checks: required columns, keys, references, not-null and length rules.

Parquet tables do not enforce keys, so the constraints a relational schema
would declare are checked as jobs that count violating rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` naming the missing columns in sorted order; starts no job."""
    present = set(df.columns)
    missing = sorted(n for n in names if n not in present)
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def primary_key_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose key is null or shared with another row.

    Keys are counted with a partial aggregate; the repeated-key groups are then
    joined back, so a hot key is never gathered into one task.
    """
    cols = list(cols)
    null_key = None
    for c in cols:
        cond = F.col(c).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    keyed = df.filter(~null_key)
    repeated = keyed.groupBy(*cols).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1).select(*cols)
    return df.filter(null_key).unionByName(keyed.join(repeated, cols, "left_semi"))


def key_violation_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the number of rows whose key is null or repeated."""
    cols = list(cols)
    null_key = None
    for c in cols:
        cond = F.col(c).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    nulls = df.filter(null_key).agg(F.count("*").alias("_v"))
    dups = (
        df.filter(~null_key).groupBy(*cols).agg(F.count("*").alias("_n"))
        .filter(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_v"))
    )
    return nulls.unionByName(dups).agg(F.sum("_v").cast("long").alias("violations"))


def foreign_key_violations(child: DataFrame, parent: DataFrame, child_col: str,
                           parent_col: str | None = None) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (a null reference is valid)."""
    parent_col = parent_col or child_col
    keys = parent.select(F.col(parent_col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    return child.filter(F.col(child_col).isNotNull()).join(
        keys, F.col(child_col) == F.col("_ref"), "left_anti"
    )


def column_rule_violations(df: DataFrame, col: str, max_length: int | None = None) -> Column:
    """Aggregate expression counting rows where ``col`` is null or longer than ``max_length`` characters."""
    bad = F.col(col).isNull()
    if max_length is not None:
        bad = bad | (F.char_length(F.col(col)) > max_length)
    return F.count_if(bad).cast("long")


def rule_table(spark: SparkSession, rules: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row ``violations`` frames into ``(rule, table_name, violations)``."""
    frames = [
        counts.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                      F.col("violations").cast("long").alias("violations"))
        for rule, (table, counts) in rules.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_rows(df: DataFrame) -> DataFrame:
    """One row: ``violations`` = number of rows of ``df``."""
    return df.agg(F.count("*").cast("long").alias("violations"))

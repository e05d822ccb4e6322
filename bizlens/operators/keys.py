"""Surrogate keys: consecutive numbers in a chosen row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import work_root


def assign_keys(df: DataFrame, order_by: Sequence[str | Column], start: int = 1, out: str = "key",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: consecutive keys ``start, start + 1, ...`` in ``order_by`` order.

    The role an auto-increment column plays at insert time, without a global
    window that would send every row to one task. Rows are range-partitioned
    on the order and sorted inside each partition; a row's key is the number
    of rows in earlier partitions (from a per-partition count, one row per
    partition, broadcast back) plus its position inside its own partition.
    Partition and position are fixed in a checkpoint in the shared work
    folder, so the count and the numbering read the same rows even when a
    task is retried. Rows equal on every order column get consecutive keys
    in no set order; order by a unique key for keys that replay exactly.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    local = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_pid").agg(F.count("*").alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    key = F.lit(int(start)) + F.col("_off") + F.col("_pos")
    return (
        local.join(F.broadcast(offsets), "_pid")
        .select(key.cast("long").alias(out), *df.columns)
    )

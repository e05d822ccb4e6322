"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` keeps every value of a group in one buffer, so a
group holding a third of a 100 TB table would not fit. :func:`exact_quantile`
instead narrows a value bracket around the wanted order statistics with
equal-width bucket counts (one column-pruned scan per round, partial
aggregation on the map side), and ranks only the few rows left in the bracket.
The per-group bracket state is a tiny table checkpointed to the session's
checkpoint folder after each round; groups small enough need no round at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.session import work_root


def _keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def exact_quantile(
    df: DataFrame,
    value: str,
    q: float,
    by: Sequence[str] = (),
    max_bracket: int = 50_000,
    buckets: int = 4096,
) -> DataFrame:
    """Exact ``q``-quantile of ``value`` per group, linearly interpolated.

    The position is ``q * (n - 1)`` counted from 0 over the group's non-null
    values, repeats included. Returns ``(*by, threshold)``; decimal inputs give
    an exact decimal threshold. Groups without values are absent.

    Rounds go on until every bracket is settled or holds at most
    ``max_bracket`` rows. Each one narrows its brackets: the two order
    statistics either share a bucket, or they are the largest value of one
    and the smallest of the next, which settles both.
    """
    work_root(df.sparkSession)
    data, keys = _keyed(df, by)
    vtype = data.schema[value].dataType
    base = data.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())

    qlit = F.lit(Decimal(repr(float(q))))
    stats = (
        base.groupBy(*keys)
        .agg(F.count("*").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        .withColumn("_pos", qlit * (F.col("_n") - 1).cast("decimal(20,0)"))
        .withColumn("_k", F.floor("_pos").cast("long"))
        .withColumn("_k1", F.least(F.col("_k") + 1, F.col("_n") - 1))
        .withColumn("_frac", F.col("_pos") - F.col("_k").cast("decimal(20,0)"))
    ).persist()
    frac = stats.select(*keys, "_k", "_k1", "_frac")
    state = stats.select(
        *keys, "_k", "_k1", "_lo", "_hi",
        F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_inside"), F.lit(False).alias("_settled"),
    )

    def in_bracket(st: DataFrame) -> DataFrame:
        return base.join(st, keys).filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))

    while True:
        todo = state.filter((F.col("_inside") > max_bracket) & (F.col("_lo") < F.col("_hi")) & ~F.col("_settled"))
        if todo.isEmpty():
            break
        span = (F.col("_hi") - F.col("_lo")).cast("double")
        rel = (F.col("_v") - F.col("_lo")).cast("double") / span
        bucketed = in_bracket(todo).withColumn(
            "_b", F.least(F.floor(rel * buckets).cast("int"), F.lit(buckets - 1))
        )
        counts = bucketed.groupBy(*keys, "_b").agg(
            F.count("*").alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        t = counts.join(todo.select(*keys, "_k", "_k1", "_below"), keys).withColumn(
            "_r0", F.col("_k") - F.col("_below")
        ).withColumn("_r1", F.col("_k1") - F.col("_below"))
        hit0 = (F.col("_before") <= F.col("_r0")) & (F.col("_r0") < F.col("_before") + F.col("_c"))
        hit1 = (F.col("_before") <= F.col("_r1")) & (F.col("_r1") < F.col("_before") + F.col("_c"))
        narrowed = t.groupBy(*keys).agg(
            F.coalesce(F.max(F.when(hit0 & hit1, F.col("_bmin"))), F.max(F.when(hit0, F.col("_bmax")))).alias("_lo"),
            F.coalesce(F.max(F.when(hit0 & hit1, F.col("_bmax"))), F.max(F.when(hit1, F.col("_bmin")))).alias("_hi"),
            F.coalesce(F.max(F.when(hit0 & hit1, False)), F.lit(True)).alias("_settled"),
            F.max(F.when(hit0, F.col("_before"))).alias("_skip"),
            F.max(F.when(hit1, F.col("_before") + F.col("_c"))).alias("_upto"),
        )
        refreshed = (
            todo.drop("_lo", "_hi", "_settled").join(narrowed, keys)
            .withColumn("_inside", F.col("_upto") - F.col("_skip"))
            .withColumn("_below", F.col("_below") + F.col("_skip"))
            .select(*keys, "_k", "_k1", "_lo", "_hi", "_below", "_inside", "_settled")
        )
        # Cut the lineage: the state is used twice per round, so its plan would double each round.
        state = state.join(todo.select(*keys), keys, "left_anti").unionByName(refreshed).checkpoint()

    # Settled brackets, and those holding one value, give both order statistics without ranking rows.
    known = F.col("_settled") | (F.col("_lo") == F.col("_hi"))
    settled = state.filter(known).select(
        *keys, F.col("_lo").alias("_v0"), F.col("_hi").alias("_v1")
    )
    rows = in_bracket(state.filter(~known))
    order = Window.partitionBy(*keys).orderBy("_v")
    ranked = rows.withColumn("_rank", F.row_number().over(order) - 1 + F.col("_below"))
    picked = ranked.filter((F.col("_rank") == F.col("_k")) | (F.col("_rank") == F.col("_k1"))).groupBy(
        *keys
    ).agg(
        F.max(F.when(F.col("_rank") == F.col("_k"), F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("_rank") == F.col("_k1"), F.col("_v"))).alias("_v1"),
    )
    out = picked.unionByName(settled).join(frac.select(*keys, "_frac"), keys)
    if isinstance(vtype, T.DecimalType):
        threshold = F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))
    else:
        v0 = F.col("_v0").cast("double")
        threshold = v0 + F.col("_frac").cast("double") * (F.col("_v1").cast("double") - v0)
    out = out.select(*keys, threshold.alias("threshold"))
    return out.drop("_all") if not by else out


def approx_quantile(df: DataFrame, value: str, q: float, by: Sequence[str] = (),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate ``q``-quantile per group, rank error at most ``n / accuracy``.

    One pass with mergeable sketches; the threshold is an actual value of the group.
    """
    grouped = df.filter(F.col(value).isNotNull()).groupBy(*by)
    return grouped.agg(F.percentile_approx(value, float(q), accuracy).alias("threshold"))


def quantile_filter(df: DataFrame, value: str, q: float, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` is at or above the exact ``q``-quantile of their group (or of all rows).

    A null group key is a group of its own. The thresholds are one row per
    group: broadcast when there is no group, otherwise joined back on
    never-null stand-ins for the keys (a null flag and the key as text).
    """
    if not by:
        t = exact_quantile(df, value, q)
        return df.crossJoin(F.broadcast(t)).filter(F.col(value) >= F.col("threshold"))
    stand_in = {}
    for i, k in enumerate(by):
        stand_in[f"_qn{i}"] = F.col(k).isNull()
        stand_in[f"_qv{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
    keyed = df.withColumns(stand_in)
    keys = list(stand_in)
    t = exact_quantile(keyed.select(*keys, value), value, q, by=keys)
    return (
        keyed.join(t, keys)
        .filter(F.col(value) >= F.col("threshold"))
        .select(*df.columns, "threshold")
    )

"""Reusable statistical operators over DataFrames.

Group statistics are computed with a partial/final aggregate and joined back,
never with a window over raw rows, so a hot group is pre-aggregated on the map
side instead of landing whole in one task. Windows appear only over already
aggregated rows (months, bins, categories).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-9


def mean_of(col: str | Column) -> Column:
    """Mean as a double: the exact (decimal) sum divided by the non-null count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def sum_or_zero(col: str | Column, cond: Column | None = None) -> Column:
    """Sum (optionally of the rows meeting ``cond``) that is 0, not null, over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c if cond is None else F.when(cond, c)), F.lit(0))


def with_group_zscore(df: DataFrame, value: str, by: Sequence[str] = (), ddof: int = 1,
                      out: str = "z") -> DataFrame:
    """Add ``(x - mean) / (std + 1e-9)`` of ``value`` within groups ``by`` (or globally).

    ``ddof=1`` uses the sample deviation (0 for a group of one), ``ddof=0`` the
    population deviation. Group statistics are aggregated and joined back.
    """
    x = F.col(value).cast("double")
    std = F.stddev_samp(x) if ddof == 1 else F.stddev_pop(x)
    stats_cols = [F.avg(x).alias("_mean"), F.coalesce(std, F.lit(0.0)).alias("_std")]
    if by:
        stats = df.groupBy(*by).agg(*stats_cols)
        joined = df.join(stats, list(by))
    else:
        stats = df.agg(*stats_cols)
        joined = df.crossJoin(F.broadcast(stats))
    z = (F.col(value).cast("double") - F.col("_mean")) / (F.col("_std") + F.lit(EPS))
    return joined.withColumn(out, z).drop("_mean", "_std")


def trend_slope(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Least-squares slope of ``value`` on its position 0, 1, ... in ``order`` per key.

    Positions ignore gaps. Returns ``(*keys, slope, slope_sign)``; the slope is 0
    below two points and its sign is decided on exact decimal sums, so a
    constant series is flat.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    pos = df.withColumn("_x", (F.row_number().over(w) - 1).cast("decimal(20,0)"))
    y = F.col(value)
    agg = pos.groupBy(*keys).agg(
        F.count("*").cast("decimal(20,0)").alias("_n"),
        F.sum("_x").alias("_sx"),
        F.sum(F.col("_x") * F.col("_x")).alias("_sxx"),
        F.sum(y).alias("_sy"),
        F.sum(F.col("_x") * y).alias("_sxy"),
    )
    num = F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")
    den = F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(F.col("_n") < 2, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
    sign = F.when(F.col("_n") < 2, F.lit(0)).otherwise(F.signum(num).cast("int"))
    return agg.select(*keys, slope.alias("slope"), sign.alias("slope_sign"))


def share_of_total(df: DataFrame, value: str, out: str, scale: float = 1.0) -> DataFrame:
    """Add each row's share of the column total (times ``scale``); null when the total is 0."""
    total = df.agg(F.sum(value).alias("_total"))
    share = F.when(
        F.col("_total") != 0,
        F.lit(scale) * (F.col(value).cast("double") / F.col("_total").cast("double")),
    )
    return df.crossJoin(F.broadcast(total)).withColumn(out, share).drop("_total")


def top_groups(df: DataFrame, key: str, measure: Column, k: int, desc: bool = True) -> DataFrame:
    """The ``k`` groups of ``key`` with the largest (or smallest) measure, ties by key."""
    ranked = df.groupBy(key).agg(measure.alias("_m"))
    order = [F.col("_m").desc() if desc else F.col("_m").asc(), F.col(key).asc()]
    return ranked.orderBy(*order).limit(k)


def keep_top_groups(df: DataFrame, key: str, measure: Column, k: int) -> DataFrame:
    """All rows of the ``k`` groups with the largest measure (semi-join on a k-row set)."""
    top = top_groups(df.filter(F.col(key).isNotNull()), key, measure, k).select(key)
    return df.join(F.broadcast(top), key, "left_semi")


def value_counts(df: DataFrame, col: str, out: str = "rows", keep_null: bool = False) -> DataFrame:
    """Rows per value of ``col``, most frequent first; null values are dropped unless kept."""
    base = df if keep_null else df.filter(F.col(col).isNotNull())
    return base.groupBy(col).agg(F.count("*").alias(out)).orderBy(F.col(out).desc(), F.col(col))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between the least and greatest value, empty bins included.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the last also holds the maximum.
    When all values are equal a single bin ``[lo - 0.5, lo + 0.5]`` holds them.
    Returns ``(bin, lower, upper, rows)``.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    bounds = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    nb = F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.lit(bins))
    bounds = bounds.filter(F.col("_lo").isNotNull()).withColumn("_nb", nb)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # The division can round a value on an edge into the neighbouring bin; the edges themselves decide.
    near = F.floor((F.col("_x") - F.col("_lo")) / width)
    near = (near + F.when(F.col("_x") >= F.col("_lo") + (near + 1) * width, 1)
            .when(F.col("_x") < F.col("_lo") + near * width, -1).otherwise(0))
    idx = F.when(F.col("_nb") == 1, F.lit(0)).otherwise(F.least(near.cast("int"), F.lit(bins - 1)))
    counts = vals.crossJoin(F.broadcast(bounds)).groupBy(idx.alias("bin")).agg(F.count("*").alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    grid = grid.filter(F.col("bin") < F.col("_nb"))
    lower = F.when(F.col("_nb") == 1, F.col("_lo") - 0.5).otherwise(F.col("_lo") + F.col("bin") * width)
    upper = F.when(F.col("_nb") == 1, F.col("_lo") + 0.5).otherwise(
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + (F.col("bin") + 1) * width)
    )
    out = grid.select("bin", lower.alias("lower"), upper.alias("upper")).join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def gaussian_density(df: DataFrame, col: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid from its least to greatest value.

    Bandwidth ``s * n^(-1/5)`` (Scott's rule, ``s`` the sample deviation). The sum
    over rows runs over distinct values weighted by their counts, each expanded
    to the fixed ``points``-row grid, so the work is ``distinct values x points``.
    ``count_scale`` is the density times ``n`` times the histogram bin width.
    Returns ``(point, <col>, density, count_scale)``.
    """
    vals = df.select(F.col(col).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    summary = vals.agg(
        F.count("*").cast("double").alias("_n"), F.stddev_samp("_x").alias("_s"),
        F.min("_x").alias("_lo"), F.max("_x").alias("_hi"),
    ).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    counts = vals.groupBy("_x").agg(F.count("*").cast("double").alias("_c"))
    per_point = (
        counts.crossJoin(F.broadcast(summary))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("_gx", F.col("_lo") + F.col("point") * step)
    )
    u = (F.col("_gx") - F.col("_x")) / F.col("_h")
    kernel = F.col("_c") * F.exp(F.lit(-0.5) * u * u) / F.lit(2.5066282746310002)
    dens = per_point.groupBy("point", "_gx", "_n", "_h", "_lo", "_hi").agg(F.sum(kernel).alias("_k"))
    density = F.col("_k") / (F.col("_n") * F.col("_h"))
    width = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise((F.col("_hi") - F.col("_lo")) / bins)
    return dens.select(
        "point", F.col("_gx").alias(col), density.alias("density"),
        (density * F.col("_n") * width).alias("count_scale"),
    )


def pivot_shares(df: DataFrame, index: str, column: str, value: str) -> DataFrame:
    """Sum of ``value`` for every pair of an ``index`` and a ``column`` value, 0 where absent.

    Returns (index, column, value, ``total``, ``share``): the total is that of the
    index, the share 0 unless the total is above 0. One row per pair instead of
    one column per value, so any number of labels fits, also ones that differ only
    in letter case. Nulls of ``column`` are left out; a null index is a group.
    """
    sums = df.groupBy(F.col(index).alias("_i"), F.col(column).alias("_c")).agg(F.sum(value).alias("_v"))
    known = sums.filter(F.col("_c").isNotNull())
    totals = sums.groupBy("_i").agg(F.coalesce(F.sum(F.when(F.col("_c").isNotNull(), F.col("_v"))), F.lit(0)).alias("total"))
    pairs = totals.crossJoin(known.select("_c").distinct())
    found = known.select(F.col("_i").alias("_fi"), F.col("_c").alias("_fc"), "_v")
    amount = F.coalesce("_v", F.lit(0))
    share = F.when(F.col("total") > 0, amount.cast("double") / F.col("total").cast("double")).otherwise(F.lit(0.0))
    return pairs.join(found, F.col("_i").eqNullSafe(F.col("_fi")) & (F.col("_c") == F.col("_fc")), "left").select(
        F.col("_i").alias(index), F.col("_c").alias(column), amount.alias(value), "total", share.alias("share"))


def baseline_excess(df: DataFrame, keys: Sequence[str], value: str, multiplier: float = 1.0,
                    out: str = "baseline", flag_out: str = "exceeds") -> DataFrame:
    """Each row with its group's mean of ``value`` times ``multiplier`` and a strict exceeds flag.

    The group means are a partial aggregate joined back (null keys matching
    null keys), so a large group is combined on the map side. A null value
    does not exceed.
    """
    keys = list(keys)
    base = df.groupBy(*keys).agg((mean_of(value) * F.lit(float(multiplier))).alias(out))
    renamed = base.select(*[F.col(k).alias(f"_b_{i}") for i, k in enumerate(keys)], out)
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(renamed[f"_b_{i}"])
        cond = c if cond is None else (cond & c)
    joined = df.join(renamed, cond).drop(*[f"_b_{i}" for i in range(len(keys))])
    exceeds = F.coalesce(F.col(value).cast("double") > F.col(out), F.lit(False))
    return joined.withColumn(flag_out, exceeds)

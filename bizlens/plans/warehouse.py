"""Retail warehouse jobs: a star of keyed tables from raw order lines, and stock levels from past demand."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.joins import is_small, stored
from bizlens.operators.keys import assign_keys
from bizlens.plans.retail import ORDER_LINES_PREPARED_SQL, prepare_order_lines
from bizlens.session import work_dir
from bizlens.sources.tables import read_table

#: The tables that lines refer to, with their key and what they hold.
DIMENSIONS = {
    "customers": ("customer_key", ("customer_id", "customer_name", "segment")),
    "places": ("place_key", ("state", "region")),
    "products": ("product_key", ("product_id", "category", "sub_category", "product_name")),
}


def _equal(a: DataFrame, b: DataFrame, cols: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in cols])


def _table(like: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, which starts empty with the columns of ``like``."""
    like.limit(0).write.mode("ignore").parquet(path)
    return like.sparkSession.read.schema(like.schema).parquet(path)


def load_star(lines: DataFrame, root: str) -> DataFrame:
    """Add order lines to the tables ``customers``, ``places``, ``products`` and ``lines`` below ``root``; returns the rows of each.

    Every distinct combination of a table's values, nulls included, has one key, which stays the same in later loads.
    ``lines`` holds each ``row_id`` once, with the keys in place of those values. A load first adds the combinations that
    are new and then the lines, so one that was cut short is completed by loading again, and a line that
    was loaded before changes nothing. One load runs at a time.
    """
    spark = lines.sparkSession
    once = prepare_order_lines(lines).dropDuplicates(["row_id"])
    moved = [c for _, cols in DIMENSIONS.values() for c in cols]
    keys = [key for key, _ in DIMENSIONS.values()]
    kept = once.select(*[F.lit(0).cast("long").alias(k) for k in keys], *[c for c in once.columns if c not in moved])
    before = _table(kept, f"{root}/lines")
    new = stored(once.join(before.select("row_id"), "row_id", "left_anti"), "new_order_lines")
    for name, (key, cols) in DIMENSIONS.items():
        path = f"{root}/{name}"
        found = new.select(*cols).distinct()
        known = _table(found.select(F.lit(0).cast("long").alias(key), *cols), path)
        unseen = found.join(known, _equal(found, known, cols), "left_anti")
        last = known.agg(F.max(key)).first()[0] or 0
        assign_keys(unseen, cols, start=last + 1, out=key).write.mode("append").parquet(path)
        keyed = spark.read.schema(known.schema).parquet(path)
        # Lines are wide: they only move to meet a table that is too large to be sent to them.
        new = new.join(F.broadcast(keyed) if is_small(keyed) else keyed, _equal(new, keyed, cols)).select(*[new[c] for c in new.columns if c not in cols], keyed[key])
    new.select(*kept.columns).write.mode("append").parquet(f"{root}/lines")
    counts = [spark.read.parquet(f"{root}/{name}").agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name in (*DIMENSIONS, "lines")]
    return reduce(DataFrame.unionByName, counts)


STAR_LOAD_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT 'customers' AS table_name, count(*) AS rows FROM (SELECT DISTINCT customer_id, customer_name, segment FROM r)
UNION ALL SELECT 'places', count(*) FROM (SELECT DISTINCT state, region FROM r)
UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT product_id, category, sub_category, product_name FROM r)
UNION ALL SELECT 'lines', count(*) FROM (SELECT DISTINCT row_id FROM r)
"""


def stock_levels(lines: DataFrame, days: int = 14, service: str = "0.95") -> DataFrame:
    """Units per product and region that met the demand of at least ``service`` of all windows of ``days`` calendar days.

    Windows start on every day from the first order of all lines on, as long as they end by the last. The demand of a product
    changes only where an order enters or leaves the window, so each order makes two steps, and the stretches
    between steps are weighed by their length. Days without orders need no rows. ``short_windows`` counts the windows with more demand.
    """
    once = prepare_order_lines(lines).dropDuplicates(["row_id"]).filter(
        F.col("order_date").isNotNull() & F.col("product_id").isNotNull() & F.col("region").isNotNull())
    ends = prepare_order_lines(lines).agg(F.min("order_date"), F.max("order_date")).first()
    pair = ["product_id", "region"]
    span = (ends[1] - ends[0]).days + 1 if ends[0] else 1
    windows = max(span - days + 1, 1)
    daily = once.groupBy(*pair, F.datediff("order_date", F.lit(ends[0]).cast("date")).alias("day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    enters = F.greatest(F.col("day") - (days - 1), F.lit(0)) if span > days else F.lit(0)
    steps = daily.select(*pair, F.explode(F.array(
        F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("change")),
        F.struct(enters.alias("at"), F.col("units").alias("change")),
        F.struct((F.col("day") + 1).alias("at"), (-F.col("units")).alias("change")))).alias("s")).select(*pair, "s.*")
    if span <= days:
        steps = steps.filter("at = 0 AND change >= 0")
    in_order = Window.partitionBy(*pair).orderBy("at")
    stretches = steps.filter(F.col("at") < windows).groupBy(*pair, "at").agg(F.sum("change").alias("change")).select(
        *pair, F.sum("change").over(in_order).alias("demand"), (F.lead("at", 1, windows).over(in_order) - F.col("at")).alias("length"))
    upto = F.sum("length").over(Window.partitionBy(*pair).orderBy("demand"))
    enough = stretches.groupBy(*pair, "demand").agg(F.sum("length").alias("length")).withColumn("upto", upto).filter(F.col("upto") >= F.lit(Decimal(service) * windows))
    return enough.groupBy(*pair).agg(F.min("demand").alias("stock"), (F.lit(windows) - F.min("upto")).cast("long").alias("short_windows"))


# --------------------------------------------------------------------------- jobs over a table folder


def retail_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_star(read_table(spark, tables_dir, "order_lines"), work_dir(spark, f"star-{uuid4().hex}"))


def retail_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_levels(read_table(spark, tables_dir, "order_lines"))

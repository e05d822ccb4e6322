"""Retail analyses over order lines.

Every report reads order lines through :func:`prepare_order_lines`: day-first
dates are parsed (bad text becomes null, never an error), and delivery days,
order year and month are added. All rows count, repeated deliveries included,
and rows whose grouping key is null are dropped.

``*_SQL`` constants state reports in DuckDB SQL over a view ``order_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import days_between, parse_date, year_dash_quarter, year_month
from bizlens.operators.baskets import BLOCK, code_items, pair_counts, recommend
from bizlens.operators.forecast import forecast_series
from bizlens.operators.joins import join_small, stored
from bizlens.operators.ml import fit_least_squares, linear_prediction, regression_metrics, with_split
from bizlens.operators.quantiles import exact_quantile
from bizlens.operators.stats import mean_of, share_of_total
from bizlens.session import REPORT_PARALLELISM, work_dir
from bizlens.sources.files import store_reports
from bizlens.sources.tables import read_table

SUM4 = "decimal(28,4)"

PREPARED_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "state", "region", "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "profit", "loaded_at", "delivery_days", "year", "month",
)


def prepare_order_lines(lines: DataFrame) -> DataFrame:
    """Parse day-first dates and add ``delivery_days``, ``year`` and ``month``."""
    parsed = lines.withColumns(
        {"order_date": parse_date("order_date"), "ship_date": parse_date("ship_date")}
    )
    return parsed.withColumns(
        {
            "delivery_days": days_between("ship_date", "order_date"),
            "year": F.year("order_date"),
            "month": F.month("order_date"),
        }
    ).select(*PREPARED_COLUMNS)


ORDER_LINES_PREPARED_SQL = r"""
WITH ol_parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(trim(order_date), '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN CAST(try_strptime(trim(order_date), '%d/%m/%Y') AS DATE) END AS order_date,
    CASE WHEN regexp_matches(trim(ship_date), '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN CAST(try_strptime(trim(ship_date), '%d/%m/%Y') AS DATE) END AS ship_date)
  FROM order_lines
), r AS (
  SELECT *, CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS delivery_days,
    CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month
  FROM ol_parsed
)
"""
PREPARE_ORDER_LINES_SQL = ORDER_LINES_PREPARED_SQL + "SELECT * FROM r"


def _not_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    return df


def totals_by(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales and profit sums per group of ``keys``."""
    return _not_null(lines, keys).groupBy(*keys).agg(
        F.sum("sales").cast(SUM4).alias("sales"), F.sum("profit").cast(SUM4).alias("profit")
    )


def _totals_sql(keys: str) -> str:
    where = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return ORDER_LINES_PREPARED_SQL + f"""
SELECT {keys}, CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM r WHERE {where} GROUP BY {keys}
"""


def category_profit(lines):
    """Sales and profit per category and sub-category."""
    return totals_by(lines, ["category", "sub_category"]).orderBy("category", "sub_category")


CATEGORY_PROFIT_SQL = _totals_sql("category, sub_category")


def state_sales(lines):
    """Sales and profit per state."""
    return totals_by(lines, ["state"]).orderBy("state")


STATE_SALES_SQL = _totals_sql("state")


def top_states(lines, k: int = 10):
    """The ``k`` states with the highest sales."""
    return totals_by(lines, ["state"]).orderBy(F.col("sales").desc(), "state").limit(k)


TOP_STATES_SQL = _totals_sql("state") + " ORDER BY sales DESC, state LIMIT 10"


def ship_mode_profit(lines):
    """Sales and profit per ship mode."""
    return totals_by(lines, ["ship_mode"]).orderBy("ship_mode")


SHIP_MODE_PROFIT_SQL = _totals_sql("ship_mode")


def region_ship_mode(lines):
    """Sales and profit per region and ship mode."""
    return totals_by(lines, ["region", "ship_mode"]).orderBy("region", "ship_mode")


REGION_SHIP_MODE_SQL = _totals_sql("region, ship_mode")


def loss_products(lines, k: int = 10):
    """The ``k`` product names with the lowest total profit, even if positive."""
    return totals_by(lines, ["product_name"]).select("product_name", "sales", "profit").orderBy(
        F.col("profit").asc(), "product_name"
    ).limit(k)


LOSS_PRODUCTS_SQL = _totals_sql("product_name") + " ORDER BY profit, product_name LIMIT 10"


def top_customers(lines, k: int = 10):
    """The ``k`` (customer id, name) groups with the highest total profit."""
    return (
        _not_null(lines, ["customer_id", "customer_name"])
        .groupBy("customer_id", "customer_name")
        .agg(F.sum("profit").cast(SUM4).alias("profit"))
        .orderBy(F.col("profit").desc(), "customer_id", "customer_name")
        .limit(k)
    )


TOP_CUSTOMERS_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT customer_id, customer_name, CAST(sum(profit) AS DECIMAL(28,4)) AS profit FROM r
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10
"""


def discount_impact(lines):
    """Mean sales and profit per exact discount value."""
    return _not_null(lines, ["discount"]).groupBy("discount").agg(
        mean_of("sales").alias("avg_sales"), mean_of("profit").alias("avg_profit")
    ).orderBy("discount")


DISCOUNT_IMPACT_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT discount, CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales,
  CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit
FROM r WHERE discount IS NOT NULL GROUP BY 1
"""


def discount_by_category(lines):
    """Mean sales and profit per discount level within each category."""
    return _not_null(lines, ["category", "discount"]).groupBy("category", "discount").agg(
        mean_of("sales").alias("avg_sales"), mean_of("profit").alias("avg_profit")
    ).orderBy("category", "discount")


DISCOUNT_BY_CATEGORY_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT category, discount, CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales,
  CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit
FROM r WHERE category IS NOT NULL AND discount IS NOT NULL GROUP BY 1, 2
"""


def delivery_time(lines):
    """Mean delivery days per ship mode (known days only, negative kept)."""
    return _not_null(lines, ["ship_mode"]).groupBy("ship_mode").agg(
        mean_of("delivery_days").alias("avg_delivery_days")
    ).orderBy("ship_mode")


DELIVERY_TIME_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT ship_mode, CAST(sum(delivery_days) AS DOUBLE) / nullif(count(delivery_days), 0) AS avg_delivery_days
FROM r WHERE ship_mode IS NOT NULL GROUP BY 1
"""


def delivery_by_segment(lines):
    """Mean delivery days and lines per customer segment and ship mode."""
    return _not_null(lines, ["segment", "ship_mode"]).groupBy("segment", "ship_mode").agg(
        F.count("*").alias("lines"), mean_of("delivery_days").alias("avg_delivery_days")
    ).orderBy("segment", "ship_mode")


DELIVERY_BY_SEGMENT_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT segment, ship_mode, count(*) AS lines,
  CAST(sum(delivery_days) AS DOUBLE) / nullif(count(delivery_days), 0) AS avg_delivery_days
FROM r WHERE segment IS NOT NULL AND ship_mode IS NOT NULL GROUP BY 1, 2
"""


def segment_value(lines):
    """Mean sales per line and number of lines per segment."""
    return _not_null(lines, ["segment"]).groupBy("segment").agg(
        mean_of("sales").alias("avg_sales"), F.count("*").alias("line_count")
    ).orderBy("segment")


SEGMENT_VALUE_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT segment, CAST(sum(sales) AS DOUBLE) / count(sales) AS avg_sales, count(*) AS line_count
FROM r WHERE segment IS NOT NULL GROUP BY 1
"""


def repeat_customers(lines):
    """Per customer, distinct orders, mean discount and total profit."""
    return _not_null(lines, ["customer_id"]).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        mean_of("discount").alias("avg_discount"),
        F.sum("profit").cast(SUM4).alias("profit"),
    ).orderBy("customer_id")


REPEAT_CUSTOMERS_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT customer_id, count(DISTINCT order_id) AS order_count,
  CAST(sum(discount) AS DOUBLE) / count(discount) AS avg_discount,
  CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM r WHERE customer_id IS NOT NULL GROUP BY 1
"""


def monthly_trend(lines):
    """Per order year and month, sums of sales, profit and discount rates."""
    return _not_null(lines, ["year", "month"]).groupBy("year", "month").agg(
        F.sum("sales").cast(SUM4).alias("sales"),
        F.sum("profit").cast(SUM4).alias("profit"),
        F.sum("discount").cast("decimal(14,2)").alias("discount"),
    ).orderBy("year", "month")


MONTHLY_TREND_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT year, month, CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(profit) AS DECIMAL(28,4)) AS profit,
  CAST(sum(discount) AS DECIMAL(14,2)) AS discount
FROM r WHERE year IS NOT NULL GROUP BY 1, 2
"""


def peak_months(lines, k: int = 10):
    """The ``k`` year-months with the highest sales."""
    return monthly_trend(lines).orderBy(F.col("sales").desc(), "year", "month").limit(k)


PEAK_MONTHS_SQL = MONTHLY_TREND_SQL + " ORDER BY sales DESC, year, month LIMIT 10"


def sales_per_unit(lines):
    """Sales, units and sales per unit for each sub-category."""
    agg = _not_null(lines, ["sub_category"]).groupBy("sub_category").agg(
        F.sum("sales").cast(SUM4).alias("sales"), F.sum("quantity").cast("long").alias("quantity")
    )
    ratio = F.when(F.col("quantity") != 0, F.col("sales").cast("double") / F.col("quantity").cast("double"))
    return agg.withColumn("sales_per_unit", ratio).orderBy("sub_category")


SALES_PER_UNIT_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT sub_category, CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity,
  CASE WHEN sum(quantity) <> 0 THEN CAST(sum(sales) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS sales_per_unit
FROM r WHERE sub_category IS NOT NULL GROUP BY 1
"""


def baskets(lines):
    """Product names of every order in ``row_id`` order, repeats kept.

    Names are collected as (row_id, name) structs so the order survives any
    partitioning; an order's lines are few, so each list is small.
    """
    return (
        _not_null(lines, ["order_id"])
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list(F.struct("row_id", "product_name"))).alias("_lines"))
        .select("order_id", F.col("_lines.product_name").alias("products"))
        .orderBy("order_id")
    )


BASKETS_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT order_id, list(product_name ORDER BY row_id, product_name) AS products FROM r
WHERE order_id IS NOT NULL GROUP BY 1
"""


def profit_r2(lines, test_fraction: float = 0.2, seed: int = 0):
    """Held-out R squared of profit ~ sales + quantity + discount (least squares)."""
    features = ["sales", "quantity", "discount"]
    usable = _not_null(lines, features + ["profit"])
    split = with_split(usable, ["row_id"], test_fraction, seed).persist()
    try:
        train = split.filter(~F.col("is_test"))
        beta = fit_least_squares(train, features, "profit")
        test = split.filter(F.col("is_test")).withColumn("prediction", linear_prediction(beta, features))
        m = regression_metrics(test, "profit").select("r2")
        counts = split.agg(
            F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if(F.col("is_test")).alias("test_rows")
        )
        rows = m.crossJoin(counts).collect()
        return lines.sparkSession.createDataFrame(rows, "r2 double, train_rows bigint, test_rows bigint")
    finally:
        split.unpersist()


# --------------------------------------------------------------------------- questions the statements pose


def profit_margins(lines):
    """Category profit plus margin (profit / sales) and its rank, ties sharing a rank."""
    cp = category_profit(lines)
    margin = F.when(F.col("sales") != 0, F.col("profit").cast("double") / F.col("sales").cast("double"))
    cp = cp.withColumn("margin", margin)
    w = Window.orderBy(F.col("margin").desc_nulls_last())
    return cp.withColumn("margin_rank", F.rank().over(w).cast("int")).orderBy("margin_rank", "category", "sub_category")


PROFIT_MARGINS_SQL = ORDER_LINES_PREPARED_SQL + """
, cp AS (
  SELECT category, sub_category, CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
  FROM r WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT *, CASE WHEN sales <> 0 THEN CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) END AS margin FROM cp
)
SELECT *, CAST(rank() OVER (ORDER BY margin DESC NULLS LAST) AS INTEGER) AS margin_rank FROM m
"""


def category_region_margin_trend(lines):
    """Least-squares trend of the monthly profit margin per category and region.

    A month's margin is its profit over its sales; a month with no sales has
    no margin and stays out of the fit. The slope is per calendar month (a
    month without orders is a gap, not a step) and also in percentage points
    per year; a negative slope flags an eroding margin. Lines are summed per
    (category, region, month) first, a map-side partial aggregate, so the fit
    runs over one row per month of each group.
    """
    monthly = _not_null(lines, ["category", "region", "year", "month"]).groupBy(
        "category", "region", "year", "month"
    ).agg(F.sum("sales").alias("_s"), F.sum("profit").alias("_p"))
    margin = F.when(F.col("_s") != 0, F.col("_p").cast("double") / F.col("_s").cast("double"))
    m = monthly.select(
        "category", "region", "_s", "_p", margin.alias("_m"),
        (F.col("year") * 12 + F.col("month") - 1).cast("double").alias("_mi"),
        F.make_date("year", "month", F.lit(1)).alias("_ms"),
    )
    fitted = F.col("_m").isNotNull()
    slope = F.regr_slope("_m", "_mi")
    total = F.when(F.sum("_s") != 0, F.sum("_p").cast("double") / F.sum("_s").cast("double"))
    return m.groupBy("category", "region").agg(
        F.count("_m").alias("months"),
        F.min(F.when(fitted, F.col("_ms"))).alias("first_month"),
        F.max(F.when(fitted, F.col("_ms"))).alias("last_month"),
        total.alias("overall_margin"),
        F.avg("_m").alias("mean_monthly_margin"),
        slope.alias("margin_slope"),
        (slope * F.lit(1200.0)).alias("slope_pts_per_year"),
        (slope < 0).alias("eroding"),
    ).orderBy(F.col("margin_slope").asc_nulls_last(), "category", "region")


CATEGORY_REGION_MARGIN_TREND_SQL = ORDER_LINES_PREPARED_SQL + """
, mo AS (
  SELECT category, region, year, month, sum(sales) AS s, sum(profit) AS p
  FROM r WHERE category IS NOT NULL AND region IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  GROUP BY 1, 2, 3, 4
), mm AS (
  SELECT *, CASE WHEN s <> 0 THEN CAST(p AS DOUBLE) / CAST(s AS DOUBLE) END AS m,
    CAST(year * 12 + month - 1 AS DOUBLE) AS mi, make_date(year, month, 1) AS ms
  FROM mo
)
SELECT category, region, count(m) AS months,
  min(ms) FILTER (WHERE m IS NOT NULL) AS first_month, max(ms) FILTER (WHERE m IS NOT NULL) AS last_month,
  CASE WHEN sum(s) <> 0 THEN CAST(sum(p) AS DOUBLE) / CAST(sum(s) AS DOUBLE) END AS overall_margin,
  avg(m) AS mean_monthly_margin,
  regr_slope(m, mi) AS margin_slope,
  regr_slope(m, mi) * 1200.0 AS slope_pts_per_year,
  regr_slope(m, mi) < 0 AS eroding
FROM mm GROUP BY 1, 2
"""


def cohort_retention(lines):
    """Monthly customer cohorts and the share of each still ordering in later months.

    A customer's cohort is the month of their first order. Per cohort and
    month offset (0 = the first month): customers who ordered in that month,
    the cohort's size and the retention in percent. Lines without customer
    or parseable order date are left out. Orders are first reduced to
    distinct (customer, month) pairs, so a customer with a large share of
    the lines adds at most one row per month to the joins that follow.
    """
    active = (
        _not_null(lines, ["customer_id", "year", "month"])
        .select("customer_id", (F.col("year") * 12 + F.col("month") - 1).alias("_m"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    counts = active.join(first, "customer_id").groupBy("_c", (F.col("_m") - F.col("_c")).alias("_k")).agg(
        F.count("*").alias("customers")
    )
    size = counts.filter(F.col("_k") == 0).select("_c", F.col("customers").alias("cohort_size"))
    month = F.make_date((F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"), F.lit(1))
    return (
        counts.join(size, "_c")
        .select(
            month.alias("cohort_month"), F.col("_k").cast("int").alias("months_since"), "customers",
            "cohort_size", F.round(F.lit(100.0) * F.col("customers") / F.col("cohort_size"), 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since")
    )


COHORT_RETENTION_SQL = ORDER_LINES_PREPARED_SQL + """
, a AS (
  SELECT DISTINCT customer_id, year * 12 + month - 1 AS m FROM r
  WHERE customer_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
), f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY 1),
cnt AS (SELECT c, m - c AS k, count(*) AS customers FROM a JOIN f USING (customer_id) GROUP BY 1, 2),
sz AS (SELECT c, customers AS cohort_size FROM cnt WHERE k = 0)
SELECT make_date(CAST(c // 12 AS INTEGER), CAST(c % 12 + 1 AS INTEGER), 1) AS cohort_month,
  CAST(k AS INTEGER) AS months_since, customers, cohort_size,
  round(100.0 * customers / cohort_size, 2) AS retention_pct
FROM cnt JOIN sz USING (c)
"""


def discount_elasticity(lines):
    """How units sold move with the discount, per sub-category: the least-squares slope of quantity on discount.

    Per sub-category: order lines with both values, their mean discount and
    mean quantity, the slope (units per unit of discount rate; null when the
    discount never varies) and the same slope per ten points of discount.
    One partial aggregate per sub-category; no line is held in one place.
    """
    usable = _not_null(lines, ["sub_category", "discount", "quantity"])
    slope = F.regr_slope(F.col("quantity").cast("double"), F.col("discount").cast("double"))
    return usable.groupBy("sub_category").agg(
        F.count("*").alias("lines"),
        F.avg(F.col("discount").cast("double")).alias("mean_discount"),
        F.avg(F.col("quantity").cast("double")).alias("mean_quantity"),
        slope.alias("units_per_discount"),
        (slope * F.lit(0.1)).alias("units_per_10pt_discount"),
    ).orderBy(F.col("units_per_discount").desc_nulls_last(), "sub_category")


DISCOUNT_ELASTICITY_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT sub_category, count(*) AS lines, avg(CAST(discount AS DOUBLE)) AS mean_discount,
  avg(CAST(quantity AS DOUBLE)) AS mean_quantity,
  regr_slope(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE)) AS units_per_discount,
  regr_slope(CAST(quantity AS DOUBLE), CAST(discount AS DOUBLE)) * 0.1 AS units_per_10pt_discount
FROM r WHERE sub_category IS NOT NULL AND discount IS NOT NULL AND quantity IS NOT NULL GROUP BY 1
"""


def region_contribution(lines):
    """Each region's share of total sales and total profit (null when a total is 0)."""
    t = totals_by(lines, ["region"])
    t = share_of_total(t, "sales", "sales_share")
    return share_of_total(t, "profit", "profit_share").orderBy("region")


REGION_CONTRIBUTION_SQL = ORDER_LINES_PREPARED_SQL + """
, t AS (
  SELECT region, CAST(sum(sales) AS DECIMAL(28,4)) AS sales, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
  FROM r WHERE region IS NOT NULL GROUP BY 1
)
SELECT region, sales, profit,
  CASE WHEN (SELECT sum(sales) FROM t) <> 0 THEN CAST(sales AS DOUBLE) / CAST((SELECT sum(sales) FROM t) AS DOUBLE) END AS sales_share,
  CASE WHEN (SELECT sum(profit) FROM t) <> 0 THEN CAST(profit AS DOUBLE) / CAST((SELECT sum(profit) FROM t) AS DOUBLE) END AS profit_share
FROM t
"""


def persistent_losses(lines):
    """Products with at least median total sales that lose money in most active months.

    The median of product totals is exact (:func:`exact_quantile` at 0.5).
    """
    named = _not_null(lines, ["product_name"])
    totals = named.groupBy("product_name").agg(
        F.sum("sales").cast(SUM4).alias("total_sales"), F.sum("profit").cast(SUM4).alias("total_profit")
    )
    monthly = (
        named.filter(F.col("order_date").isNotNull())
        .groupBy("product_name", year_month("order_date").alias("_ym"))
        .agg(F.sum("profit").alias("_p"))
        .groupBy("product_name")
        .agg(F.count("*").alias("active_months"), F.count_if(F.col("_p") < 0).alias("loss_months"))
    )
    median = exact_quantile(totals, "total_sales", 0.5).withColumnRenamed("threshold", "_median")
    return (
        totals.join(monthly, "product_name")
        .crossJoin(F.broadcast(median))
        .filter((F.col("total_sales") >= F.col("_median")) & (F.col("loss_months") * 2 > F.col("active_months")))
        .select("product_name", "total_sales", "total_profit", "active_months", "loss_months")
        .orderBy("product_name")
    )


PERSISTENT_LOSSES_SQL = ORDER_LINES_PREPARED_SQL + """
, n AS (SELECT * FROM r WHERE product_name IS NOT NULL),
t AS (
  SELECT product_name, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales, CAST(sum(profit) AS DECIMAL(28,4)) AS total_profit
  FROM n GROUP BY 1
), pm AS (
  SELECT product_name, strftime(order_date, '%Y-%m') AS ym, sum(profit) AS p FROM n WHERE order_date IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT product_name, count(*) AS active_months, count(*) FILTER (WHERE p < 0) AS loss_months FROM pm GROUP BY 1
), med AS (SELECT quantile_cont(CAST(total_sales AS DOUBLE), 0.5) AS median FROM t)
SELECT t.product_name, total_sales, total_profit, active_months, loss_months
FROM t JOIN m USING (product_name), med
WHERE CAST(total_sales AS DOUBLE) >= median AND loss_months * 2 > active_months
"""


def ship_mode_usage(lines):
    """Orders, lines, mean line profit and loss-line share per ship mode."""
    return _not_null(lines, ["ship_mode"]).groupBy("ship_mode").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("lines"),
        mean_of("profit").alias("avg_profit"),
        (F.count_if(F.col("profit") < 0) / F.count("*")).alias("loss_rate"),
    ).orderBy("ship_mode")


SHIP_MODE_USAGE_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT ship_mode, count(DISTINCT order_id) AS orders, count(*) AS lines,
  CAST(sum(profit) AS DOUBLE) / count(profit) AS avg_profit,
  CAST(count(*) FILTER (WHERE profit < 0) AS DOUBLE) / count(*) AS loss_rate
FROM r WHERE ship_mode IS NOT NULL GROUP BY 1
"""


def order_value(lines):
    """Mean order total (sum of the order's lines in the segment) per segment."""
    orders = _not_null(lines, ["segment"]).groupBy("segment", "order_id").agg(F.sum("sales").alias("_total"))
    return orders.groupBy("segment").agg(
        F.count("order_id").alias("orders"),
        mean_of("_total").alias("avg_order_value"),
        F.sum("_total").cast(SUM4).alias("total_sales"),
    ).orderBy("segment")


ORDER_VALUE_SQL = ORDER_LINES_PREPARED_SQL + """
, o AS (SELECT segment, order_id, sum(sales) AS total FROM r WHERE segment IS NOT NULL GROUP BY 1, 2)
SELECT segment, count(order_id) AS orders, CAST(sum(total) AS DOUBLE) / count(total) AS avg_order_value,
  CAST(sum(total) AS DECIMAL(28,4)) AS total_sales
FROM o GROUP BY 1
"""


def top_customer_purchases(lines, k: int = 10, per_customer: int = 3):
    """For each of the ``k`` most profitable customers, their largest sub-categories by sales."""
    top = top_customers(lines, k).select("customer_id", "customer_name")
    keys = ["customer_id", "customer_name"]
    spend = (
        _not_null(lines, keys + ["sub_category"])
        .join(F.broadcast(top), keys, "left_semi")
        .groupBy(*keys, "sub_category")
        .agg(F.sum("sales").cast(SUM4).alias("sales"))
    )
    w = Window.partitionBy(*keys).orderBy(F.col("sales").desc(), "sub_category")
    return (
        spend.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= per_customer)
        .select("customer_id", "customer_name", "rank", "sub_category", "sales")
        .orderBy("customer_id", "customer_name", "rank")
    )


TOP_CUSTOMER_PURCHASES_SQL = ORDER_LINES_PREPARED_SQL + """
, top AS (
  SELECT customer_id, customer_name FROM r WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
  GROUP BY 1, 2 ORDER BY sum(profit) DESC, 1, 2 LIMIT 10
), s AS (
  SELECT customer_id, customer_name, sub_category, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
  FROM r JOIN top USING (customer_id, customer_name) WHERE sub_category IS NOT NULL GROUP BY 1, 2, 3
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id, customer_name ORDER BY sales DESC, sub_category) AS INTEGER) AS rank FROM s
)
SELECT customer_id, customer_name, rank, sub_category, sales FROM k WHERE rank <= 3
"""


def repeat_correlation(lines):
    """Pearson correlation of customers' order counts with their profit and mean discount."""
    rc = repeat_customers(lines).dropna()
    oc = F.col("order_count").cast("double")
    agg = rc.agg(
        F.count("*").alias("customers"),
        F.corr(oc, F.col("profit").cast("double")).alias("_cp"),
        F.corr(oc, F.col("avg_discount")).alias("_cd"),
    )
    return agg.select(
        "customers",
        F.when(~F.isnan("_cp"), F.col("_cp")).alias("corr_profit"),
        F.when(~F.isnan("_cd"), F.col("_cd")).alias("corr_discount"),
    )


REPEAT_CORRELATION_SQL = ORDER_LINES_PREPARED_SQL + """
, c AS (
  SELECT customer_id, count(DISTINCT order_id) AS order_count,
    CAST(sum(discount) AS DOUBLE) / count(discount) AS avg_discount, sum(profit) AS profit
  FROM r WHERE customer_id IS NOT NULL GROUP BY 1
), d AS (SELECT * FROM c WHERE avg_discount IS NOT NULL AND profit IS NOT NULL),
x AS (
  SELECT count(*) AS customers, corr(CAST(order_count AS DOUBLE), CAST(profit AS DOUBLE)) AS cp,
    corr(CAST(order_count AS DOUBLE), avg_discount) AS cd FROM d
)
SELECT customers, CASE WHEN isnan(cp) THEN NULL ELSE cp END AS corr_profit,
  CASE WHEN isnan(cd) THEN NULL ELSE cd END AS corr_discount FROM x
"""


def peak_periods_by_region(lines, grain: str = "month", k: int = 3):
    """The ``k`` months (``yyyy-MM``) or quarters (``yyyy-Qn``) with the highest sales per region."""
    if grain not in ("month", "quarter"):
        raise ValueError("grain must be month or quarter")
    period = year_month("order_date") if grain == "month" else year_dash_quarter("order_date")
    sales = (
        _not_null(lines, ["region", "order_date"])
        .groupBy("region", period.alias("period"))
        .agg(F.sum("sales").cast(SUM4).alias("sales"))
    )
    w = Window.partitionBy("region").orderBy(F.col("sales").desc(), "period")
    return (
        sales.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("region", "rank", "period", "sales")
        .orderBy("region", "rank")
    )


PEAK_PERIODS_BY_REGION_SQL = ORDER_LINES_PREPARED_SQL + """
, s AS (
  SELECT region, strftime(order_date, '%Y-%m') AS period, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
  FROM r WHERE region IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), k AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY sales DESC, period) AS INTEGER) AS rank FROM s)
SELECT region, rank, period, sales FROM k WHERE rank <= 3
"""


def product_pairs(lines, min_orders: int = 2, block: int = BLOCK):
    """Product pairs bought together in at least ``min_orders`` orders, with support, confidence, lift.

    Baskets are the distinct product names per order, read once and stored with numbers for names. Products in fewer than
    ``min_orders`` orders cannot be in a kept pair and are pruned first.
    """
    basket, names = code_items(_not_null(lines, ["order_id"]).select("order_id", "product_name").distinct(), "product_name")
    orders = lines.agg(F.count_distinct("order_id").cast("double")).first()[0]
    product_orders = stored(basket.groupBy("item").agg(F.count("*").alias("_with")).join(names, "item"), "product_orders")
    kept = join_small(basket, stored(product_orders.filter(F.col("_with") >= min_orders).select("item"), "frequent_products"), ["item"], "left_semi")
    together = pair_counts(kept, "order_id", block).filter(F.col("together") >= min_orders)
    pa, pb = (product_orders.select(F.col("item").alias(side), F.col("name").alias(f"product_{side}"), F.col("_with").alias(f"_n{side}")) for side in "ab")
    n = F.lit(orders)
    support = F.col("together") / n
    return (
        together.join(pa, "a").join(pb, "b")
        .select(
            "product_a", "product_b", F.col("together").alias("orders_together"),
            support.alias("support"),
            (F.col("together") / F.col("_na")).alias("confidence_ab"),
            (F.col("together") / F.col("_nb")).alias("confidence_ba"),
            (support / ((F.col("_na") / n) * (F.col("_nb") / n))).alias("lift"),
        )
        .orderBy(F.col("orders_together").desc(), "product_a", "product_b")
    )


PRODUCT_PAIRS_SQL = ORDER_LINES_PREPARED_SQL + """
, b AS (SELECT DISTINCT order_id, product_name FROM r WHERE order_id IS NOT NULL AND product_name IS NOT NULL),
n AS (SELECT CAST(count(DISTINCT order_id) AS DOUBLE) AS orders FROM r WHERE order_id IS NOT NULL),
p AS (SELECT product_name, count(*) AS c FROM b GROUP BY 1),
t AS (
  SELECT x.product_name AS product_a, y.product_name AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_name < y.product_name GROUP BY 1, 2
  HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_together, orders_together / orders AS support,
  orders_together / pa.c AS confidence_ab, orders_together / pb.c AS confidence_ba,
  (orders_together / orders) / ((pa.c / orders) * (pb.c / orders)) AS lift
FROM t JOIN p pa ON pa.product_name = product_a JOIN p pb ON pb.product_name = product_b, n
"""


def recommendations(lines, k: int = 10):
    """For each customer the ``k`` products most often ordered together with what they bought, for campaigns.

    Products compare as exact text; ties go to the name that comes first in binary order.
    """
    coded, names = code_items(lines.select("customer_id", "order_id", "product_name").distinct(), "product_name")
    together = stored(pair_counts(_not_null(coded, ["order_id"]).select("order_id", "item").distinct(), "order_id"), "products_together")
    best = recommend(coded, "customer_id", together, k)
    return join_small(best, names, ["item"]).select("customer_id", "rank", F.col("name").alias("product_name"), "score")


RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_name FROM order_lines WHERE order_id IS NOT NULL AND product_name IS NOT NULL),
t AS (SELECT x.product_name AS a, y.product_name AS b, count(*) AS n FROM b x JOIN b y USING (order_id) WHERE x.product_name <> y.product_name GROUP BY 1, 2),
c AS (SELECT DISTINCT customer_id, product_name FROM order_lines WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
s AS (SELECT customer_id, t.b AS product_name, CAST(sum(n) AS BIGINT) AS score FROM c JOIN t ON t.a = c.product_name GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name) AS INTEGER) AS rank FROM s ANTI JOIN c USING (customer_id, product_name))
SELECT customer_id, rank, product_name, score FROM r WHERE rank <= 10
"""


def profit_drivers(lines):
    """Standardised least-squares coefficients of profit on sales, quantity and discount, ranked."""
    features = ["sales", "quantity", "discount"]
    usable = _not_null(lines, features + ["profit"])
    beta = fit_least_squares(usable, features, "profit")
    sds = usable.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in features + ["profit"]]).collect()[0]
    rows = []
    for f, b in zip(features, beta[1:]):
        sy = sds["profit"]
        rows.append((f, float(b) * sds[f] / sy if sy else 0.0))
    rows.sort(key=lambda r: (-abs(r[1]), r[0]))
    ranked = [(f, c, i + 1) for i, (f, c) in enumerate(rows)]
    return lines.sparkSession.createDataFrame(ranked, "feature string, coefficient double, rank int")


def loss_rate_by_category(lines):
    """Share of loss-making lines (profit < 0) per category and sub-category."""
    return _not_null(lines, ["category", "sub_category"]).groupBy("category", "sub_category").agg(
        F.count("*").alias("lines"), F.count_if(F.col("profit") < 0).alias("loss_lines")
    ).withColumn("loss_rate", F.col("loss_lines") / F.col("lines")).orderBy("category", "sub_category")


LOSS_RATE_BY_CATEGORY_SQL = ORDER_LINES_PREPARED_SQL + """
SELECT category, sub_category, count(*) AS lines, count(*) FILTER (WHERE profit < 0) AS loss_lines,
  CAST(count(*) FILTER (WHERE profit < 0) AS DOUBLE) / count(*) AS loss_rate
FROM r WHERE category IS NOT NULL AND sub_category IS NOT NULL GROUP BY 1, 2
"""


def sales_forecast(lines, steps: int = 1):
    """Next month's sales per category and region from that pair's monthly series."""
    monthly = (
        _not_null(lines, ["category", "region", "order_date"])
        .groupBy("category", "region", year_month("order_date").alias("ym"))
        .agg(F.sum("sales").alias("sales"))
    )
    fc = forecast_series(monthly, ["category", "region"], "ym", "sales", steps=steps,
                         fitted_label="ARIMA", short_label="Naive", failed_label="Naive")
    last = F.to_date(F.concat(F.col("last_period"), F.lit("-01")))
    return fc.select(
        "category", "region", F.col("last_period").alias("last_month"),
        F.date_format(F.add_months(last, steps), "yyyy-MM").alias("forecast_month"),
        F.col("points").alias("months"), F.col("forecast").alias("forecast_sales"), "method",
    ).orderBy("category", "region")


# --------------------------------------------------------------------------- report pack

PACK_REPORTS = (
    "retail_category_profit", "retail_state_sales", "retail_top_states", "retail_discount_impact",
    "retail_loss_products", "retail_delivery_time", "retail_ship_mode_profit", "retail_region_ship_mode",
    "retail_segment_value", "retail_top_customers", "retail_repeat_customers", "retail_monthly_trend",
    "retail_peak_months", "retail_sales_per_unit", "retail_baskets", "retail_profit_r2",
)


def report_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The fifteen retail answers as full tables over prepared lines."""
    return {
        "retail_category_profit": category_profit(lines), "retail_state_sales": state_sales(lines),
        "retail_top_states": top_states(lines), "retail_discount_impact": discount_impact(lines),
        "retail_loss_products": loss_products(lines), "retail_delivery_time": delivery_time(lines),
        "retail_ship_mode_profit": ship_mode_profit(lines), "retail_region_ship_mode": region_ship_mode(lines),
        "retail_segment_value": segment_value(lines), "retail_top_customers": top_customers(lines),
        "retail_repeat_customers": repeat_customers(lines), "retail_monthly_trend": monthly_trend(lines),
        "retail_peak_months": peak_months(lines), "retail_sales_per_unit": sales_per_unit(lines),
        "retail_baskets": baskets(lines), "retail_profit_r2": profit_r2(lines),
    }


def report_pack(order_lines: DataFrame, parallelism: int = REPORT_PARALLELISM, out_dir: str | None = None) -> DataFrame:
    """Parse order lines once and answer the fifteen questions; returns (report, rows).

    Every report is kept as a table below ``out_dir``, a new folder of the shared work folder unless given.
    """
    lines = prepare_order_lines(order_lines).persist()
    spark = lines.sparkSession
    try:
        tables = report_tables(lines)
        return store_reports(spark, {name: (lambda name=name: tables[name]) for name in PACK_REPORTS},
                             out_dir or work_dir(spark, f"retail_reports-{uuid4().hex}"), parallelism)
    finally:
        lines.unpersist()


# --------------------------------------------------------------------------- jobs over a table folder


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_order_lines(read_table(spark, tables_dir, "order_lines"))


def retail_prepare(spark, tables_dir):
    return _lines(spark, tables_dir)


def retail_category_profit(spark, tables_dir):
    return category_profit(_lines(spark, tables_dir))


def retail_state_sales(spark, tables_dir):
    return state_sales(_lines(spark, tables_dir))


def retail_top_states(spark, tables_dir):
    return top_states(_lines(spark, tables_dir))


def retail_discount_impact(spark, tables_dir):
    return discount_impact(_lines(spark, tables_dir))


def retail_loss_products(spark, tables_dir):
    return loss_products(_lines(spark, tables_dir))


def retail_delivery_time(spark, tables_dir):
    return delivery_time(_lines(spark, tables_dir))


def retail_ship_mode_profit(spark, tables_dir):
    return ship_mode_profit(_lines(spark, tables_dir))


def retail_region_ship_mode(spark, tables_dir):
    return region_ship_mode(_lines(spark, tables_dir))


def retail_segment_value(spark, tables_dir):
    return segment_value(_lines(spark, tables_dir))


def retail_top_customers(spark, tables_dir):
    return top_customers(_lines(spark, tables_dir))


def retail_repeat_customers(spark, tables_dir):
    return repeat_customers(_lines(spark, tables_dir))


def retail_category_region_margin_trend(spark, tables_dir):
    return category_region_margin_trend(_lines(spark, tables_dir))


def retail_cohort_retention(spark, tables_dir):
    return cohort_retention(_lines(spark, tables_dir))


def retail_discount_elasticity(spark, tables_dir):
    return discount_elasticity(_lines(spark, tables_dir))


def retail_monthly_trend(spark, tables_dir):
    return monthly_trend(_lines(spark, tables_dir))


def retail_peak_months(spark, tables_dir):
    return peak_months(_lines(spark, tables_dir))


def retail_sales_per_unit(spark, tables_dir):
    return sales_per_unit(_lines(spark, tables_dir))


def retail_baskets(spark, tables_dir):
    return baskets(_lines(spark, tables_dir))


def retail_profit_r2(spark, tables_dir):
    return profit_r2(_lines(spark, tables_dir))


def retail_profit_margins(spark, tables_dir):
    return profit_margins(_lines(spark, tables_dir))


def retail_region_contribution(spark, tables_dir):
    return region_contribution(_lines(spark, tables_dir))


def retail_discount_by_category(spark, tables_dir):
    return discount_by_category(_lines(spark, tables_dir))


def retail_persistent_losses(spark, tables_dir):
    return persistent_losses(_lines(spark, tables_dir))


def retail_delivery_by_segment(spark, tables_dir):
    return delivery_by_segment(_lines(spark, tables_dir))


def retail_ship_mode_usage(spark, tables_dir):
    return ship_mode_usage(_lines(spark, tables_dir))


def retail_order_value(spark, tables_dir):
    return order_value(_lines(spark, tables_dir))


def retail_top_customer_purchases(spark, tables_dir):
    return top_customer_purchases(_lines(spark, tables_dir))


def retail_repeat_correlation(spark, tables_dir):
    return repeat_correlation(_lines(spark, tables_dir))


def retail_peak_periods_by_region(spark, tables_dir):
    return peak_periods_by_region(_lines(spark, tables_dir))


def retail_product_pairs(spark, tables_dir):
    return product_pairs(_lines(spark, tables_dir))


def retail_recommendations(spark, tables_dir):
    return recommendations(read_table(spark, tables_dir, "order_lines"))


def retail_profit_drivers(spark, tables_dir):
    return profit_drivers(_lines(spark, tables_dir))


def retail_loss_rate_by_category(spark, tables_dir):
    return loss_rate_by_category(_lines(spark, tables_dir))


def retail_sales_forecast(spark, tables_dir):
    return sales_forecast(_lines(spark, tables_dir))


def retail_report_pack(spark, tables_dir):
    return report_pack(read_table(spark, tables_dir, "order_lines"))

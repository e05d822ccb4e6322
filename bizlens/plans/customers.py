"""Customer analyses over purchase rows.

Rows are purchases, not customers: a customer with many rows weighs many
times, except in the lifetime-value reports, which reduce to one row per
customer. Null grouping keys are dropped.

``*_SQL`` constants state reports in DuckDB SQL over a view ``purchases``.
"""

from __future__ import annotations
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.bins import bin_column
from bizlens.operators.ml import (
    add_label_codes,
    class_report,
    confusion_counts,
    fit_forest,
    fit_least_squares,
    fit_logistic,
    kmeans_labels,
    linear_prediction,
    predict,
    principal_axes,
    project,
    standardize,
    with_split,
)
from bizlens.operators.stats import gaussian_density, histogram, mean_of
from bizlens.session import REPORT_PARALLELISM, work_dir
from bizlens.sources.files import store_reports
from bizlens.sources.tables import read_table

# Spending-score bands: right-closed edges and their labels.
SCORE_EDGES = (0, 40, 70, 100)
SCORE_LABELS = ("Low", "Medium", "High")
AS_OF = "2025-04-01"


def average_age(p: DataFrame) -> DataFrame:
    """Mean age over purchase rows."""
    return p.agg(mean_of("age").alias("avg_age"))


AVERAGE_AGE_SQL = "SELECT CAST(sum(age) AS DOUBLE) / nullif(count(age), 0) AS avg_age FROM purchases"


def gender_distribution(p: DataFrame) -> DataFrame:
    """Purchase rows per gender, most first."""
    return p.filter(F.col("gender").isNotNull()).groupBy("gender").agg(F.count("*").alias("rows")).orderBy(
        F.col("rows").desc(), "gender"
    )


GENDER_DISTRIBUTION_SQL = "SELECT gender, count(*) AS rows FROM purchases WHERE gender IS NOT NULL GROUP BY 1"


def income_by_city(p: DataFrame, k: int = 10) -> DataFrame:
    """Mean income in the ``k`` cities with the most purchase rows (one aggregate, then top-k)."""
    return (
        p.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count("*").alias("rows"), mean_of("annual_income").alias("avg_income"))
        .orderBy(F.col("rows").desc(), "city")
        .limit(k)
    )


INCOME_BY_CITY_SQL = """
SELECT city, count(*) AS rows, CAST(sum(annual_income) AS DOUBLE) / nullif(count(annual_income), 0) AS avg_income
FROM purchases WHERE city IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""


def age_histogram(p: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width age bins from the least to the greatest age."""
    return histogram(p, "age", bins).orderBy("bin")


AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS x FROM purchases WHERE age IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(20) t(i), b WHERE lo < hi OR i = 0),
c AS (
  SELECT CASE WHEN lo = hi THEN 0 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20.0)) AS INTEGER)
      + CASE WHEN x >= lo + (floor((x - lo) / ((hi - lo) / 20.0)) + 1) * ((hi - lo) / 20.0) THEN 1
             WHEN x < lo + floor((x - lo) / ((hi - lo) / 20.0)) * ((hi - lo) / 20.0) THEN -1 ELSE 0 END, 19) END AS bin,
    count(*) AS rows
  FROM v, b GROUP BY 1
)
SELECT g.bin,
  CASE WHEN lo = hi THEN lo - 0.5 ELSE lo + g.bin * ((hi - lo) / 20.0) END AS lower,
  CASE WHEN lo = hi THEN lo + 0.5 WHEN g.bin = 19 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 20.0) END AS upper,
  coalesce(c.rows, 0) AS rows
FROM g CROSS JOIN b LEFT JOIN c USING (bin)
"""


def age_density(p: DataFrame, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density of age on 200 points, also scaled to the histogram's counts."""
    return gaussian_density(p, "age", points=points, bins=bins).orderBy("point")


AGE_DENSITY_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS x FROM purchases WHERE age IS NOT NULL),
s AS (SELECT count(*)::DOUBLE AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199.0 AS gx FROM range(200) t(i), h),
c AS (SELECT x, count(*)::DOUBLE AS k FROM v GROUP BY 1),
d AS (
  SELECT point, gx, sum(k * exp(-0.5 * ((gx - x) / bw) * ((gx - x) / bw)) / 2.5066282746310002) / (n * bw) AS density,
    any_value(n) AS n, any_value(lo) AS lo, any_value(hi) AS hi
  FROM g, c, h GROUP BY point, gx, n, bw
)
SELECT point, gx AS age, density, density * n * CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 20.0 END AS count_scale FROM d
"""


def product_summary(p: DataFrame) -> DataFrame:
    """Revenue total, mean and count per product category, largest revenue first."""
    return (
        p.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            F.coalesce(F.sum("purchase_amount"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
            mean_of("purchase_amount").alias("average_revenue"),
            F.count("purchase_amount").alias("purchase_count"),
        )
        .orderBy(F.col("total_revenue").desc(), "product_category")
    )


PRODUCT_SUMMARY_SQL = """
SELECT product_category, CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(purchase_amount) AS DOUBLE) / nullif(count(purchase_amount), 0) AS average_revenue,
  count(purchase_amount) AS purchase_count
FROM purchases WHERE product_category IS NOT NULL GROUP BY 1
"""


def revenue_share(p: DataFrame) -> DataFrame:
    """Each category's percentage of total revenue (null when the total is 0)."""
    s = product_summary(p).select("product_category", "total_revenue")
    total = s.agg(F.sum("total_revenue").alias("_t"))
    pct = F.when(F.col("_t") != 0, F.lit(100.0) * (F.col("total_revenue").cast("double") / F.col("_t").cast("double")))
    return s.crossJoin(F.broadcast(total)).select("product_category", pct.alias("share_pct")).orderBy("product_category")


REVENUE_SHARE_SQL = """
WITH s AS (SELECT product_category, CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(28,2)) AS t
  FROM purchases WHERE product_category IS NOT NULL GROUP BY 1)
SELECT product_category, CASE WHEN (SELECT sum(t) FROM s) <> 0
  THEN 100.0 * (CAST(t AS DOUBLE) / CAST((SELECT sum(t) FROM s) AS DOUBLE)) END AS share_pct FROM s
"""


def spending_segments(p: DataFrame, edges=SCORE_EDGES, labels=SCORE_LABELS) -> DataFrame:
    """Rows, mean income and mean purchase per right-closed spending-score band, empty bands kept."""
    spark = p.sparkSession
    banded = p.withColumn("segment", bin_column("spending_score", edges, labels)).filter(F.col("segment").isNotNull())
    agg = banded.groupBy("segment").agg(
        F.count("customer_id").alias("customer_count"),
        mean_of("annual_income").alias("avg_income"),
        mean_of("purchase_amount").alias("avg_purchase"),
    )
    grid = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], "segment string, _order int")
    return grid.join(agg, "segment", "left").select(
        "segment", F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
        "avg_income", "avg_purchase", "_order",
    ).orderBy("_order").drop("_order")


SPENDING_SEGMENTS_SQL = """
WITH b AS (
  SELECT *, CASE WHEN spending_score > 0 AND spending_score <= 40 THEN 'Low'
    WHEN spending_score > 40 AND spending_score <= 70 THEN 'Medium'
    WHEN spending_score > 70 AND spending_score <= 100 THEN 'High' END AS segment FROM purchases
), a AS (
  SELECT segment, count(customer_id) AS customer_count,
    CAST(sum(annual_income) AS DOUBLE) / nullif(count(annual_income), 0) AS avg_income,
    CAST(sum(purchase_amount) AS DOUBLE) / nullif(count(purchase_amount), 0) AS avg_purchase
  FROM b WHERE segment IS NOT NULL GROUP BY 1
)
SELECT l.segment, coalesce(a.customer_count, 0) AS customer_count, a.avg_income, a.avg_purchase
FROM (VALUES ('Low'), ('Medium'), ('High')) l(segment) LEFT JOIN a USING (segment)
"""


def high_value_models(p: DataFrame, threshold: float = 1000.0, test_fraction: float = 0.3,
                      seed: int = 42, trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Predict ``purchase_amount > threshold`` with logistic regression and a random forest.

    Features: age, gender code, income, score and category code, standardised
    with the training rows' means and deviations. Seeded 70/30 split on the
    transaction id. One row per model and actual class with precision, recall,
    f1 and support; the forest rows also carry the confusion counts.
    """
    spark = p.sparkSession
    raw = ["age", "gender", "annual_income", "spending_score", "product_category", "purchase_amount"]
    usable = p.dropna(subset=raw)
    coded = add_label_codes(usable, ["gender", "product_category"]).withColumn(
        "label", F.when(F.col("purchase_amount") > F.lit(threshold), 1).otherwise(0)
    )
    features = ["age", "gender_code", "annual_income", "spending_score", "product_category_code"]
    split = with_split(coded, ["txn_id"], test_fraction, seed)
    stats = split.filter(~F.col("is_test")).agg(
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}") for f in features],
    )
    scaled = split.crossJoin(F.broadcast(stats)).withColumns(
        {
            f"z_{f}": F.when(F.col(f"s_{f}") > 0, (F.col(f).cast("double") - F.col(f"m_{f}")) / F.col(f"s_{f}")).otherwise(0.0)
            for f in features
        }
    ).select("txn_id", "label", "is_test", *[f"z_{f}" for f in features]).persist()
    try:
        zf = [f"z_{f}" for f in features]
        train, test = scaled.filter(~F.col("is_test")), scaled.filter(F.col("is_test"))
        out = []
        for name, model in (
            ("logistic", fit_logistic(train, zf, "label")),
            ("forest", fit_forest(train, zf, "label", seed=seed, trees=trees, max_depth=max_depth)),
        ):
            conf = confusion_counts(predict(model, test, zf), "label", [0, 1])
            rep = class_report(conf)
            if name == "forest":
                wide = conf.groupBy("actual").agg(
                    F.sum(F.when(F.col("predicted") == 0, F.col("count"))).alias("pred_0"),
                    F.sum(F.when(F.col("predicted") == 1, F.col("count"))).alias("pred_1"),
                )
                rep = rep.join(wide, "actual")
            else:
                rep = rep.withColumn("pred_0", F.lit(None).cast("long")).withColumn("pred_1", F.lit(None).cast("long"))
            out.extend(
                rep.select(
                    F.lit(name).alias("model"), F.col("actual").cast("int"), "precision", "recall", "f1",
                    "support", F.col("pred_0").cast("long"), F.col("pred_1").cast("long"),
                ).collect()
            )
        schema = ("model string, actual int, precision double, recall double, f1 double, support bigint, "
                  "pred_0 bigint, pred_1 bigint")
        return spark.createDataFrame(out, schema).orderBy("model", "actual")
    finally:
        scaled.unpersist()


def lifetime_value(p: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per customer: purchases, mean amount, days since signup, recency and lifetime value."""
    anchor = F.lit(as_of).cast("date")
    return (
        p.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("frequency"),
            mean_of("purchase_amount").alias("avg_amount"),
            F.max(F.datediff(anchor, F.col("signup_date"))).alias("days_since_signup"),
            F.min(F.datediff(anchor, F.col("last_purchase_date"))).alias("recency"),
        )
        .withColumn("clv", F.col("frequency").cast("double") * F.col("avg_amount"))
        .orderBy("customer_id")
    )


LIFETIME_VALUE_SQL = f"""
SELECT customer_id, count(*) AS frequency,
  CAST(sum(purchase_amount) AS DOUBLE) / nullif(count(purchase_amount), 0) AS avg_amount,
  CAST(max(date_diff('day', signup_date, DATE '{AS_OF}')) AS INTEGER) AS days_since_signup,
  CAST(min(date_diff('day', last_purchase_date, DATE '{AS_OF}')) AS INTEGER) AS recency,
  CAST(count(*) AS DOUBLE) * (CAST(sum(purchase_amount) AS DOUBLE) / nullif(count(purchase_amount), 0)) AS clv
FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1
"""


def lifetime_value_models(p: DataFrame, alpha: float = 1.0, test_fraction: float = 0.2, seed: int = 42,
                          as_of: str = AS_OF) -> DataFrame:
    """Linear and ridge fits of lifetime value on four unscaled customer features.

    Seeded 80/20 split by customer. Both are exact least-squares solutions from
    one Gram-matrix aggregate; ridge penalises the slopes by ``alpha``.
    """
    spark = p.sparkSession
    features = ["frequency", "avg_amount", "days_since_signup", "recency"]
    clv = lifetime_value(p, as_of).dropna(subset=features + ["clv"])
    split = with_split(clv, ["customer_id"], test_fraction, seed).persist()
    try:
        train, test = split.filter(~F.col("is_test")), split.filter(F.col("is_test"))
        rows = []
        for name, ridge in (("linear", 0.0), ("ridge", float(alpha))):
            beta = fit_least_squares(train, features, "clv", ridge=ridge)
            scored = test.withColumn("prediction", linear_prediction(beta, features))
            m = scored.agg(F.count("*").alias("n"), F.avg((F.col("clv") - F.col("prediction")) ** 2).alias("mse")).collect()[0]
            first = [r[0] for r in scored.orderBy("customer_id").limit(5).select("prediction").collect()]
            rows.append((name, int(m["n"]), m["mse"], first))
        return spark.createDataFrame(rows, "model string, test_rows bigint, test_mse double, first_predictions array<double>")
    finally:
        split.unpersist()


def clusters(p: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means clusters of purchase rows on standardised features, with two principal components."""
    usable = p.dropna(subset=["age", "annual_income", "spending_score", "product_category"])
    coded = add_label_codes(usable, ["product_category"])
    feats = ["age", "annual_income", "spending_score", "product_category_code"]
    std = standardize(coded.select("txn_id", "customer_id", *feats), feats).persist()
    try:
        labelled = kmeans_labels(std, feats, k=k, seed=seed)
        axes = principal_axes(std, feats, 2)
        out = project(labelled, feats, axes, ["pca1", "pca2"])
        return out.select("txn_id", "customer_id", F.col("cluster").cast("int"), "pca1", "pca2").orderBy("txn_id")
    finally:
        std.unpersist()


REPORTS = (
    "cust_average_age", "cust_gender_distribution", "cust_income_by_city", "cust_age_histogram",
    "cust_age_density", "cust_product_summary", "cust_revenue_share", "cust_spending_segments",
    "cust_high_value_models", "cust_lifetime_value", "cust_lifetime_value_models", "cust_clusters",
)


def customer_report(p: DataFrame, parallelism: int = REPORT_PARALLELISM, out_dir: str | None = None) -> DataFrame:
    """Read purchases once and produce the twelve customer reports; returns (report, rows).

    Every report, chart data included, is kept as a table below ``out_dir``, a new folder of the shared
    work folder unless given.
    """
    spark = p.sparkSession
    cached = p.persist()
    try:
        builders = {
            "cust_average_age": average_age, "cust_gender_distribution": gender_distribution,
            "cust_income_by_city": income_by_city, "cust_age_histogram": age_histogram,
            "cust_age_density": age_density, "cust_product_summary": product_summary,
            "cust_revenue_share": revenue_share, "cust_spending_segments": spending_segments,
            "cust_high_value_models": high_value_models, "cust_lifetime_value": lifetime_value,
            "cust_lifetime_value_models": lifetime_value_models, "cust_clusters": clusters,
        }
        return store_reports(spark, {name: (lambda b=builders[name]: b(cached)) for name in REPORTS},
                             out_dir or work_dir(spark, f"customer_reports-{uuid4().hex}"), parallelism)
    finally:
        cached.unpersist()


# --------------------------------------------------------------------------- jobs over a table folder


def _p(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def cust_average_age(spark, tables_dir):
    return average_age(_p(spark, tables_dir))


def cust_gender_distribution(spark, tables_dir):
    return gender_distribution(_p(spark, tables_dir))


def cust_income_by_city(spark, tables_dir):
    return income_by_city(_p(spark, tables_dir))


def cust_age_histogram(spark, tables_dir):
    return age_histogram(_p(spark, tables_dir))


def cust_age_density(spark, tables_dir):
    return age_density(_p(spark, tables_dir))


def cust_product_summary(spark, tables_dir):
    return product_summary(_p(spark, tables_dir))


def cust_revenue_share(spark, tables_dir):
    return revenue_share(_p(spark, tables_dir))


def cust_spending_segments(spark, tables_dir):
    return spending_segments(_p(spark, tables_dir))


def cust_high_value_models(spark, tables_dir):
    return high_value_models(_p(spark, tables_dir))


def cust_lifetime_value(spark, tables_dir):
    return lifetime_value(_p(spark, tables_dir))


def cust_lifetime_value_models(spark, tables_dir):
    return lifetime_value_models(_p(spark, tables_dir))


def cust_clusters(spark, tables_dir):
    return clusters(_p(spark, tables_dir))


def cust_customer_report(spark, tables_dir):
    return customer_report(_p(spark, tables_dir))

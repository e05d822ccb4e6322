"""Machine-learning jobs over retail order lines.

Lines are parsed strictly (a present date that does not parse stops the
job), only positive sales are kept, and category, sub-category, segment and
region get 0-based codes in sorted order. The default features are sales,
quantity, discount and the category, sub-category and segment codes; splits
are a seeded 80/20 hash of the line id.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start, parse_date, require_parseable
from bizlens.operators.ml import (
    add_label_codes,
    confusion_counts,
    fit_forest,
    fit_least_squares,
    forest_stages,
    kmeans_labels,
    label_codes,
    linear_prediction,
    predict,
    principal_axes,
    project,
    score_bins,
    standardize,
    with_split,
)
from bizlens.session import run_parallel, work_dir
from bizlens.sources.tables import read_table

FEATURES = ("sales", "quantity", "discount", "category_code", "sub_category_code", "segment_code")
CODED = ("category", "sub_category", "segment", "region")
SCORED_NUMBERS = ("sales", "quantity", "discount")
SCORED_LABELS = ("category", "sub_category", "segment")
SEED = 42
TEST_FRACTION = 0.2

PREPARED_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "segment", "category",
    "sub_category", "region", "sales", "quantity", "discount", "profit",
    "category_code", "sub_category_code", "segment_code", "region_code",
)


def positive_sales(lines: DataFrame) -> DataFrame:
    """Lines with sales above zero, their dates parsed strictly."""
    require_parseable(lines, ["order_date", "ship_date"])
    parsed = lines.withColumns({"order_date": parse_date("order_date"), "ship_date": parse_date("ship_date")})
    return parsed.filter(F.col("sales") > 0)


def prepare(lines: DataFrame) -> DataFrame:
    """Strictly parse dates, keep positive sales and add the four label codes."""
    return add_label_codes(positive_sales(lines), CODED).select(*PREPARED_COLUMNS)


def _split(df: DataFrame, columns: Sequence[str], seed: int = SEED) -> DataFrame:
    """``columns`` of the rows with ``is_test``; callers keep the result in memory, so it holds nothing else."""
    return with_split(df.select("row_id", *columns), ["row_id"], TEST_FRACTION, seed).drop("row_id")


def profit_model(prepared: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Least-squares profit on the features; rows in train and test and the test MSE."""
    usable = prepared.dropna(subset=list(features) + ["profit"])
    split = _split(usable, [*features, "profit"]).persist()
    try:
        beta = fit_least_squares(split.filter(~F.col("is_test")), features, "profit")
        scored = split.withColumn("prediction", linear_prediction(beta, features))
        err = (F.col("profit").cast("double") - F.col("prediction")) ** 2
        row = scored.agg(
            F.count_if(~F.col("is_test")).alias("train_rows"),
            F.count_if(F.col("is_test")).alias("test_rows"),
            F.avg(F.when(F.col("is_test"), err)).alias("test_mse"),
        ).collect()
        return prepared.sparkSession.createDataFrame(row, "train_rows bigint, test_rows bigint, test_mse double")
    finally:
        split.unpersist()


def loss_model(prepared: DataFrame, features: Sequence[str] = FEATURES, trees: int = 100,
               max_depth: int = 10) -> DataFrame:
    """Random forest for profit < 0; the test confusion matrix with accuracy on every row."""
    usable = prepared.dropna(subset=list(features) + ["profit"]).withColumn(
        "label", F.when(F.col("profit") < 0, 1).otherwise(0)
    )
    split = _split(usable, [*features, "label"]).persist()
    try:
        model = fit_forest(split.filter(~F.col("is_test")), features, "label", seed=SEED, trees=trees, max_depth=max_depth)
        conf = confusion_counts(predict(model, split.filter(F.col("is_test")), features), "label", [0, 1]).persist()
        acc = conf.agg(
            (F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))) / F.sum("count")).alias("accuracy")
        )
        rows = conf.crossJoin(acc).select("actual", "predicted", "count", "accuracy").orderBy("actual", "predicted").collect()
        conf.unpersist()
        return prepared.sparkSession.createDataFrame(rows, "actual int, predicted int, count bigint, accuracy double")
    finally:
        split.unpersist()


def _loss_inputs(lines: DataFrame) -> DataFrame:
    """Each line once, with the numbers that the loss scorer reads; a missing one is -1, which no line has."""
    once = positive_sales(lines).dropDuplicates(["row_id"])
    return once.withColumns({f"{c}_number": F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in SCORED_NUMBERS})


def fit_loss_scorer(lines: DataFrame, path: str, before: str = "2024-01-01", trees: int = 50, max_depth: int = 10) -> None:
    """Learn from lines ordered before a date which lose money, and store the model at ``path``, a new folder.

    The stored pipeline holds the codes of categories, sub-categories and segments with the forest, so that a later
    run gives equal lines equal scores whatever else it reads. Values that it has not seen, and nulls, share a code of their own.
    """
    past = _loss_inputs(lines).filter((F.col("order_date") < F.lit(before).cast("date")) & F.col("profit").isNotNull())
    codes = [f"{c}_position" for c in SCORED_LABELS]
    coder = StringIndexer(inputCols=list(SCORED_LABELS), outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=max_depth, maxBins=64, featureSubsetStrategy="sqrt", seed=SEED)
    labelled = past.withColumn("label", (F.col("profit") < 0).cast("double")).persist()
    try:
        if labelled.select("label").distinct().count() < 2:
            raise ValueError(f"lines ordered before {before} must hold both losses and others")
        coded = coder.fit(labelled)
        fitted = forest_stages(coded.transform(labelled), [f"{c}_number" for c in SCORED_NUMBERS] + codes, forest)
        PipelineModel([coded, *fitted]).save(path)
    finally:
        labelled.unpersist()


def score_losses(lines: DataFrame, path: str, since: str = "2024-01-01") -> DataFrame:
    """Score the lines ordered on or after a date with the model stored at ``path``, one row each.

    ``actual_loss`` tells what became of a line; the model does not read its profit.
    """
    later = _loss_inputs(lines).filter(F.col("order_date") >= F.lit(since).cast("date"))
    scored = score_bins(PipelineModel.load(path), later, "probability").withColumn("loss_probability", vector_to_array("probability")[1])
    return scored.select(
        "row_id", "loss_probability", (F.col("loss_probability") > 0.5).cast("int").alias("predicted_loss"),
        F.when(F.col("profit") < 0, 1).otherwise(0).alias("actual_loss"))


def ship_mode_model(prepared: DataFrame, features: Sequence[str] = FEATURES, trees: int = 100,
                    max_depth: int = 10) -> DataFrame:
    """Random forest for the ship mode; number of classes, test rows and accuracy."""
    usable = label_codes(prepared.dropna(subset=list(features) + ["ship_mode"]), "ship_mode", "label")
    split = _split(usable, [*features, "label"]).persist()
    try:
        model = fit_forest(split.filter(~F.col("is_test")), features, "label", seed=SEED, trees=trees, max_depth=max_depth)
        scored = predict(model, split.filter(F.col("is_test")), features)
        acc = scored.agg(
            F.count("*").alias("test_rows"),
            F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        ).collect()[0]
        classes = usable.select("ship_mode").distinct().count()
        return prepared.sparkSession.createDataFrame(
            [(int(classes), int(acc["test_rows"]), acc["accuracy"])], "classes int, test_rows bigint, accuracy double"
        )
    finally:
        split.unpersist()


def customer_features(prepared: DataFrame) -> DataFrame:
    """Per customer: total sales, mean discount and quantity, and the first line's segment code."""
    # Unlike the least pair of id and code, this is kept in a fixed place per customer, so the lines need no sorting.
    first_segment = F.min_by("segment_code", F.when(F.col("segment").isNotNull(), F.col("row_id")))
    return (
        prepared.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("sales").cast("decimal(28,4)").alias("sales_sum"),
            F.avg(F.col("discount").cast("double")).alias("avg_discount"),
            F.avg(F.col("quantity").cast("double")).alias("avg_quantity"),
            first_segment.alias("segment_code"),
        )
        .orderBy("customer_id")
    )


def customer_clusters(prepared: DataFrame, k: int = 3) -> DataFrame:
    """k-means on the standardised customer features, plus two principal components."""
    feats = ["sales_sum", "avg_discount", "avg_quantity", "segment_code"]
    cf = customer_features(prepared).dropna(subset=feats)
    std = standardize(cf, feats).persist()
    try:
        labelled = kmeans_labels(std, feats, k=k, seed=SEED)
        axes = principal_axes(std, feats, 2)
        return project(labelled, feats, axes, ["pc1", "pc2"]).select(
            "customer_id", F.col("cluster").cast("int"), "pc1", "pc2"
        ).orderBy("customer_id")
    finally:
        std.unpersist()


def monthly_sales(prepared: DataFrame) -> DataFrame:
    """Sales per calendar month of the order date (positive-sales lines)."""
    return (
        prepared.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(F.sum("sales").cast("decimal(28,4)").alias("sales"))
        .orderBy("month_start")
    )


MONTHLY_SALES_SQL = r"""
WITH p AS (
  SELECT CASE WHEN regexp_matches(trim(order_date), '^\d{1,2}/\d{1,2}/\d{4}$')
    THEN CAST(try_strptime(trim(order_date), '%d/%m/%Y') AS DATE) END AS d, sales
  FROM order_lines WHERE sales > 0
)
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM p WHERE d IS NOT NULL GROUP BY 1
"""

CUSTOMER_FEATURES_SQL = r"""
WITH p AS (SELECT * FROM order_lines WHERE sales > 0),
seg AS (SELECT segment, CAST(row_number() OVER (ORDER BY segment) - 1 AS INTEGER) AS segment_code
  FROM (SELECT DISTINCT segment FROM p WHERE segment IS NOT NULL)),
c AS (SELECT p.*, seg.segment_code FROM p LEFT JOIN seg USING (segment))
SELECT customer_id, CAST(sum(sales) AS DECIMAL(28,4)) AS sales_sum, avg(CAST(discount AS DOUBLE)) AS avg_discount,
  avg(CAST(quantity AS DOUBLE)) AS avg_quantity,
  arg_min(segment_code, row_id) FILTER (WHERE segment IS NOT NULL) AS segment_code
FROM c WHERE customer_id IS NOT NULL GROUP BY 1
"""


def ml_report(lines: DataFrame) -> DataFrame:
    """Prepare once, fit the profit, loss, ship-mode and cluster models; one row per figure.

    The loss classifier's confusion matrix comes as one figure per cell.
    """
    spark = lines.sparkSession
    prepared = prepare(lines).select("row_id", "order_date", "ship_mode", "customer_id", "segment", "profit", *FEATURES).persist()

    def clustered():
        return customer_clusters(prepared).agg(F.count("*").alias("n"), F.count_distinct("cluster").alias("k")).collect()[0]

    try:
        prepared.count()
        # Between the levels of its trees a forest leaves most of the cluster idle, so the models are fitted side by side.
        done = run_parallel({
            "loss": lambda: loss_model(prepared).collect(), "ship": lambda: ship_mode_model(prepared).collect()[0],
            "profit": lambda: profit_model(prepared).collect()[0], "clusters": clustered})
        profit, matrix, ship, cl = (done[k] for k in ("profit", "loss", "ship", "clusters"))
        months = monthly_sales(prepared).count()
        rows = [
            ("profit_regression", "test_mse", float(profit["test_mse"])),
            ("loss_classifier", "accuracy", float(matrix[0]["accuracy"])),
            *[("loss_classifier", f"actual_{r['actual']}_predicted_{r['predicted']}", float(r["count"])) for r in matrix],
            ("ship_mode_classifier", "accuracy", float(ship["accuracy"])),
            ("customer_clusters", "customers", float(cl["n"])),
            ("customer_clusters", "clusters", float(cl["k"])),
            ("monthly_sales", "months", float(months)),
        ]
        return spark.createDataFrame(rows, "task string, metric string, value double")
    finally:
        prepared.unpersist()


# --------------------------------------------------------------------------- jobs over a table folder


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(read_table(spark, tables_dir, "order_lines"))


def retail_ml_prepare(spark, tables_dir):
    return _prepared(spark, tables_dir)


def retail_ml_profit(spark, tables_dir):
    return profit_model(_prepared(spark, tables_dir))


def retail_ml_loss(spark, tables_dir):
    return loss_model(_prepared(spark, tables_dir))


def retail_loss_scoring(spark, tables_dir):
    """Learn from orders before 2024, store the model, and score the orders since then with it."""
    lines = read_table(spark, tables_dir, "order_lines")
    model = work_dir(spark, f"loss-model-{uuid.uuid4().hex}")
    fit_loss_scorer(lines, model)
    return score_losses(lines, model)


def retail_ml_customer_features(spark, tables_dir):
    return customer_features(_prepared(spark, tables_dir))


def retail_ml_customer_clusters(spark, tables_dir):
    return customer_clusters(_prepared(spark, tables_dir))


def retail_ml_ship_mode(spark, tables_dir):
    return ship_mode_model(_prepared(spark, tables_dir))


def retail_ml_monthly_sales(spark, tables_dir):
    return monthly_sales(_prepared(spark, tables_dir))


def retail_ml_report(spark, tables_dir):
    return ml_report(read_table(spark, tables_dir, "order_lines"))

"""Features, models and metrics that train and score on Spark.

Linear models with a handful of features are solved exactly from the Gram
matrix ``X'X`` and ``X'y``, gathered in one distributed aggregate (a few
dozen numbers reach the driver). Forests, k-means and logistic regression use
MLlib. Metrics are returned as DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.joins import join_small, stored
from bizlens.session import run_parallel

#: Up to so many rows a forest learns from them one by one; of more, rows with equal binned features are put together.
FOREST_ROWS = 1 << 17
#: Parts that these are dealt into. Each part reads the whole forest and sends sums for all nodes of a level, so more parts cost more.
FOREST_PARTS = 12

# --------------------------------------------------------------------------- encoding and scaling


def _coded_labels(df: DataFrame, col: str, out: str) -> DataFrame:
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    return stored(values.withColumn(out, (F.row_number().over(Window.orderBy(col)) - 1).cast("int")), "labels")


def label_codes(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of ``col`` among its sorted distinct non-null values.

    The distinct values form a small table that is numbered and stored once
    and sent to all tasks, so the rows stay where they are instead of
    gathering in one task per label; null values get null codes.
    """
    out = out or f"{col}_code"
    return join_small(df, _coded_labels(df, col, out), [col], "left")


def add_label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    tables = [(c, _coded_labels(df, c, f"{c}_code")) for c in cols]
    for c, table in tables:
        df = join_small(df, table, [c], "left")
    return df


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace (or add with ``suffix``) each column by ``(x - mean) / population sd``.

    A constant column becomes 0. The means and deviations are one aggregate
    row broadcast back.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{i}") for i, c in enumerate(cols)],
    )
    joined = df.crossJoin(F.broadcast(stats))
    new = {}
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        s = F.col(f"_s_{i}")
        new[c + suffix] = F.when(s > 0, (x - F.col(f"_m_{i}")) / s).otherwise(F.lit(0.0))
    out = joined.withColumns(new)
    return out.drop(*[f"_m_{i}" for i in range(len(cols))], *[f"_s_{i}" for i in range(len(cols))])


# --------------------------------------------------------------------------- splitting


def with_split(df: DataFrame, cols: Sequence[str], test_fraction: float, seed: int) -> DataFrame:
    """Add ``is_test``: true for the rows with the lowest seeded hashes of ``cols``, ``test_fraction`` of them.

    The limit is that point of the actual hashes, so small tables are split in
    the same proportion as large ones. A row's hash never depends on
    partitioning, so the split replays exactly on any cluster layout.
    """
    h = F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(1 << 40))
    limit = df.agg(F.percentile_approx(h, float(test_fraction), 100_000)).first()[0]
    return df.withColumn("is_test", h <= F.lit(limit) if limit is not None else F.lit(False))


# --------------------------------------------------------------------------- least squares


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str, ridge: float = 0.0,
                      intercept: bool = True) -> np.ndarray:
    """Least-squares coefficients ``[b0, b1, ...]`` (``b0`` the intercept, 0 without one).

    ``ridge`` adds ``ridge * ||b||^2`` for the slopes only. The Gram matrix is
    one aggregate of ``(k + 1)(k + 2) / 2`` sums over the rows.
    """
    cols = ([F.lit(1.0)] if intercept else []) + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    k = len(cols)
    exprs = []
    for i in range(k):
        for j in range(i, k):
            exprs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        exprs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    row = df.agg(*exprs).collect()[0]
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    penalty = np.eye(k) * ridge
    if intercept:
        penalty[0, 0] = 0.0
    beta = np.linalg.lstsq(xtx + penalty, xty, rcond=None)[0]
    return np.concatenate([[0.0], beta]) if not intercept else beta


def linear_prediction(beta: Sequence[float], features: Sequence[str]) -> Column:
    pred = F.lit(float(beta[0]))
    for b, f in zip(beta[1:], features):
        pred = pred + F.lit(float(b)) * F.col(f).cast("double")
    return pred


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``mse`` and ``r2`` (1 - residual / total sum of squares around the mean)."""
    y = F.col(label).cast("double")
    r = y - F.col(prediction)
    m = scored.agg(
        F.count("*").alias("rows"), F.avg(r * r).alias("mse"),
        F.sum(r * r).alias("_sse"), (F.var_pop(y) * F.count(y)).alias("_sst"),
    )
    return m.select("rows", "mse", (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


# --------------------------------------------------------------------------- classification


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(
        df.withColumns({f: F.col(f).cast("double") for f in features})
    )


def _bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> list[list[float]]:
    """Edges of up to ``bins`` bins per feature: one bin per value where it has no more values, else quantiles."""
    points = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.approx_count_distinct(f).alias(f"n_{f}") for f in features],
                 *[F.percentile_approx(f, points, 10_000).alias(f"q_{f}") for f in features]).first()
    few = [f for f in features if row[f"n_{f}"] <= 2 * bins]
    values = df.agg(F.lit(0), *[F.collect_set(f).alias(f) for f in few]).first()
    edges = []
    for f in features:
        found = sorted(set(values[f])) if f in few else []
        inner = (found[1:] or found) if 0 < len(found) <= bins else sorted(set(row[f"q_{f}"]))
        edges.append([-np.inf, *inner, np.inf])
    return edges


def forest_stages(train: DataFrame, features: Sequence[str], forest: RandomForestClassifier) -> list[Transformer]:
    """Fit ``forest`` on the double columns ``features``; returns the fitted stages, the forest last.

    A forest only looks at the bins of its features. Of more than ``FOREST_ROWS`` rows, those with equal bins and label
    become weighted rows, each for at most one in ``FOREST_ROWS / 8`` of all, so that the samples of the
    trees still differ. Every row counts, and the trees, which read their rows once per level, take no longer as the table grows.
    """
    label = forest.getLabelCol()
    data = train.select(*features, label)
    rows = data.count()
    if rows <= FOREST_ROWS:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
        return [assembler, forest.fit(assembler.transform(data))]
    names = [f"{f}_bin" for f in features]
    binner = Bucketizer(splitsArray=_bin_edges(data, features, forest.getMaxBins()), inputCols=list(features), outputCols=names)
    parts = F.ceil(F.col("count") / -(-rows // max(FOREST_ROWS // 8, 1)))
    weighted = binner.transform(data).groupBy(*names, label).count().select(
        *names, label, (F.col("count") / parts).alias("weight"), F.explode(F.sequence(F.lit(1).cast("long"), parts)).alias("part"))
    by = [*names, label, "part"]
    dealt = weighted.repartition(FOREST_PARTS, *by).sortWithinPartitions(*by).persist()
    assembler = VectorAssembler(inputCols=names, outputCol="binned", handleInvalid="error")
    try:
        # With its place in each tree kept, a row need not pass through all trees again at every level.
        binned = forest.copy({forest.featuresCol: "binned", forest.weightCol: "weight", forest.cacheNodeIds: True})
        return [binner, assembler, binned.fit(assembler.transform(dealt))]
    finally:
        dealt.unpersist()


def fit_forest(train: DataFrame, features: Sequence[str], label: str, seed: int = 42,
               trees: int = 100, max_depth: int = 10, max_bins: int = 64):
    """Random forest classifier: Gini, square-root feature subsets, ``trees`` trees."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", impurity="gini", seed=seed, maxBins=max_bins,
    )
    stages = forest_stages(train.select(*[F.col(c).cast("double").alias(c) for c in (*features, label)]), features, rf)
    # ``predict`` assembles the features itself.
    return stages[-1] if len(stages) == 2 else PipelineModel(stages)


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, c: float = 1.0):
    """Binary logistic regression with a squared-norm penalty ``1 / C`` on the summed loss."""
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, regParam=1.0 / (c * max(n, 1)), elasticNetParam=0.0,
        standardization=False, maxIter=200, tol=1e-9,
    )
    return lr.fit(assemble(train, features).withColumn(label, F.col(label).cast("double")))


def score_bins(model: PipelineModel, df: DataFrame, *outputs: str) -> DataFrame:
    """Add ``outputs`` of the forest that ends ``model``, a pipeline with the stages of :func:`forest_stages`.

    A forest over bins gives rows with equal bins the same result, so it looks at each combination of bins once. These come
    sorted, since neighbours then take nearly the same way through the trees.
    """
    *before, assembler, forest = model.stages
    df = PipelineModel(before).transform(df)
    names = assembler.getInputCols()
    if assembler.getOutputCol() != "binned":
        return forest.transform(assembler.transform(df))
    combinations = df.select(*names).distinct().repartition(FOREST_PARTS, *names).sortWithinPartitions(*names)
    scores = stored(forest.transform(assembler.transform(combinations)).select(*names, *outputs), "forest_scores")
    return join_small(df, scores, names).drop(*names)


def predict(model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    if isinstance(model, PipelineModel):
        scored = score_bins(model, df.withColumns({f: F.col(f).cast("double") for f in features}), "prediction")
    else:
        scored = model.transform(assemble(df, features)).drop("features", "rawPrediction", "probability")
    return scored.withColumn("prediction", F.col("prediction").cast("int"))


def confusion_counts(scored: DataFrame, label: str, classes: Sequence[int],
                     prediction: str = "prediction") -> DataFrame:
    """(actual, predicted, count) over the full class grid, empty cells 0."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    counts = scored.groupBy(
        F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")
    ).agg(F.count("*").alias("count"))
    return grid.join(counts, ["actual", "predicted"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long")
    )


def class_report(confusion: DataFrame) -> DataFrame:
    """Per actual class: precision, recall, f1 (null when undefined) and support."""
    by_actual = confusion.groupBy("actual").agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("_tp"),
    )
    by_pred = confusion.groupBy(F.col("predicted").alias("actual")).agg(F.sum("count").alias("_pp"))
    rep = by_actual.join(by_pred, "actual", "left")
    precision = F.try_divide(F.col("_tp").cast("double"), F.col("_pp").cast("double"))
    recall = F.try_divide(F.col("_tp").cast("double"), F.col("support").cast("double"))
    rep = rep.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return rep.withColumn("f1", f1).select(
        "actual", "precision", "recall", "f1", F.col("support").cast("long")
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """The report of a classifier: (label, precision, recall, f1, support), undefined scores 0.

    One row per class, then ``accuracy`` (the same in all three), ``macro avg`` (plain
    means over the classes) and ``weighted avg`` (means weighted by support).
    """
    zero = F.lit(0.0)
    scores = ["precision", "recall", "f1"]
    per_class = class_report(confusion).select("actual", *[F.coalesce(c, zero).alias(c) for c in scores], F.coalesce("support", F.lit(0)).alias("support"))
    right = confusion.agg(F.coalesce(F.try_divide(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).cast("double"), F.sum("count").cast("double")), zero).alias("_a"))
    support = F.sum("support").cast("long").alias("support")
    macro = per_class.agg(*[F.avg(c).alias(c) for c in scores], support)
    weighted = per_class.agg(*[F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), F.sum("support")), zero).alias(c) for c in scores], support)
    accuracy = right.crossJoin(per_class.agg(support)).select(*[F.col("_a").alias(c) for c in scores], "support")
    rows = per_class.select(F.lit(0).alias("_o"), F.col("actual").cast("string").alias("label"), *scores, "support")
    for i, (label, part) in enumerate((("accuracy", accuracy), ("macro avg", macro), ("weighted avg", weighted)), 1):
        rows = rows.unionByName(part.select(F.lit(i).alias("_o"), F.lit(label).alias("label"), *scores, "support"))
    return rows.orderBy("_o", "label").drop("_o")


# --------------------------------------------------------------------------- clustering and PCA


def kmeans_labels(df: DataFrame, features: Sequence[str], k: int = 3, seed: int = 42,
                  restarts: int = 2, tol: float = 1e-4) -> DataFrame:
    """Add ``cluster`` from the best of ``restarts`` seeded k-means runs, numbered by centroid order.

    Clusters are renumbered by their centroids sorted lexicographically, so
    the labels do not depend on initialisation order. The restarts are
    independent fits over one cached input and run side by side; the lowest
    cost wins, ties going to the earliest seed. An input that the caller has
    cached is not cached again.
    """
    data = assemble(df, features)
    if not df.is_cached:
        data.persist()
    try:
        def fit(r):
            km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed + r,
                        maxIter=300, tol=tol)
            return km.fit(data)

        models = run_parallel({r: (lambda r=r: fit(r)) for r in range(restarts)}, restarts)
        best = min((models[r] for r in range(restarts)), key=lambda m: m.summary.trainingCost)
        centers = [tuple(c.tolist()) for c in best.clusterCenters()]
        order = sorted(range(len(centers)), key=lambda i: centers[i])
        remap = {old: new for new, old in enumerate(order)}
        mapping = F.create_map(*[x for old, new in remap.items() for x in (F.lit(old), F.lit(new))])
        out = best.transform(data).withColumn("cluster", mapping[F.col("cluster")].cast("int"))
        return out.drop("features")
    finally:
        if not df.is_cached:
            data.unpersist()


def principal_axes(df: DataFrame, features: Sequence[str], k: int = 2) -> np.ndarray:
    """Top ``k`` eigenvectors of the covariance of ``features`` (columns of the result).

    The covariance is one aggregate of sums; each axis is signed so its largest
    loading is positive.
    """
    cols = [F.col(f).cast("double") for f in features]
    n = len(cols)
    exprs = [F.count("*").alias("n")] + [F.sum(c).alias(f"s_{i}") for i, c in enumerate(cols)]
    for i in range(n):
        for j in range(i, n):
            exprs.append(F.sum(cols[i] * cols[j]).alias(f"p_{i}_{j}"))
    row = df.agg(*exprs).collect()[0]
    cnt = float(row["n"])
    mean = np.array([row[f"s_{i}"] / cnt for i in range(n)])
    cov = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            cov[i, j] = cov[j, i] = row[f"p_{i}_{j}"] / cnt - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = vecs[:, order]
    for j in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def project(df: DataFrame, features: Sequence[str], axes: np.ndarray, names: Sequence[str]) -> DataFrame:
    """Add one column per axis: the dot product of the (centred) features with it."""
    means = df.agg(*[F.avg(F.col(f).cast("double")).alias(f"_m{i}") for i, f in enumerate(features)])
    joined = df.crossJoin(F.broadcast(means))
    new = {}
    for j, name in enumerate(names):
        expr = F.lit(0.0)
        for i, f in enumerate(features):
            expr = expr + F.lit(float(axes[i, j])) * (F.col(f).cast("double") - F.col(f"_m{i}"))
        new[name] = expr
    return joined.withColumns(new).drop(*[f"_m{i}" for i in range(len(features))])


def vector_column_to_array(col: str) -> Column:
    return vector_to_array(F.col(col))

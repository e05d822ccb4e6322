"""Models against NumPy and planted signals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.operators.forecast import fit_arima_111, forecast_arima_111, forecast_series
from bizlens.operators.ml import (
    class_report,
    confusion_counts,
    fit_least_squares,
    kmeans_labels,
    label_codes,
    principal_axes,
    standardize,
    with_split,
)


@pytest.fixture(scope="module")
def regression(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * [10, 2, 0.5]
    y = 4.0 + x @ np.array([1.5, -2.0, 7.0]) + rng.normal(scale=0.1, size=400)
    rows = [(i, *map(float, xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(rows, "id long, a double, b double, c double, y double")


def test_least_squares_matches_numpy(regression):
    x, y, df = regression
    beta = fit_least_squares(df, ["a", "b", "c"], "y")
    ref = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert beta == pytest.approx(ref, rel=1e-8)


def test_ridge_matches_closed_form(regression):
    x, y, df = regression
    alpha = 5.0
    beta = fit_least_squares(df, ["a", "b", "c"], "y", ridge=alpha)
    xc, yc = x - x.mean(0), y - y.mean()
    slopes = np.linalg.solve(xc.T @ xc + alpha * np.eye(3), xc.T @ yc)
    assert beta[1:] == pytest.approx(slopes, rel=1e-7)
    assert beta[0] == pytest.approx(y.mean() - x.mean(0) @ slopes, rel=1e-7)


def test_split_is_deterministic_and_partitions(spark, regression):
    _, _, df = regression
    a = with_split(df, ["id"], 0.2, 42).filter("is_test").select("id").collect()
    b = with_split(df.repartition(7), ["id"], 0.2, 42).filter("is_test").select("id").collect()
    assert sorted(a) == sorted(b)
    assert 40 <= len(a) <= 120
    total = with_split(df, ["id"], 0.2, 42).groupBy("is_test").count().collect()
    assert sum(r["count"] for r in total) == 400


def test_label_codes_sorted(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("a",)], "v string")
    got = sorted((r.v, r.v_code) for r in label_codes(df, "v").collect() if r.v is not None)
    assert got == [("a", 0), ("a", 0), ("b", 1), ("c", 2)]


def test_standardize_population(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    rows = standardize(df, ["x", "k"]).collect()
    assert [r.x for r in rows] == pytest.approx([-1.2247449, 0.0, 1.2247449])
    assert {r.k for r in rows} == {0.0}


def test_principal_axes_match_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) @ np.array([[3, 0, 0], [1, 1, 0], [0, 0, 0.2]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    axes = principal_axes(df, ["a", "b", "c"], 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    ref = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        assert abs(float(axes[:, j] @ ref[:, j])) == pytest.approx(1.0, abs=1e-8)


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(11)
    centers = np.array([[0, 0], [10, 10], [-10, 10]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(50, 2)) for c in centers])
    df = spark.createDataFrame([(i, float(p[0]), float(p[1])) for i, p in enumerate(pts)], "id long, x double, y double")
    labels = kmeans_labels(df, ["x", "y"], k=3).orderBy("id").select("cluster").collect()
    groups = [labels[i * 50].cluster for i in range(3)]
    assert len(set(groups)) == 3
    for i in range(3):
        assert {r.cluster for r in labels[i * 50:(i + 1) * 50]} == {groups[i]}


def test_confusion_grid_and_report(spark):
    scored = spark.createDataFrame([(1, 1), (1, 1), (0, 1), (0, 0)], "label int, prediction int")
    conf = {(r.actual, r.predicted): r["count"] for r in confusion_counts(scored, "label", [0, 1]).collect()}
    assert conf == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    rep = {r.actual: r for r in class_report(confusion_counts(scored, "label", [0, 1])).collect()}
    assert rep[1].precision == pytest.approx(2 / 3) and rep[1].recall == 1.0 and rep[0].support == 2


def _simulate(phi, theta, n, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    w = np.zeros(n)
    prev_w, prev_e = 0.0, e[0]
    for t in range(n):
        w[t] = phi * prev_w + e[t + 1] + theta * prev_e
        prev_w, prev_e = w[t], e[t + 1]
    return 100 + np.cumsum(w)


def test_arima_recovers_planted_parameters():
    y = _simulate(0.6, -0.3, 3000, seed=1)
    phi, theta = fit_arima_111(y)
    assert phi == pytest.approx(0.6, abs=0.08)
    assert theta == pytest.approx(-0.3, abs=0.1)
    f = forecast_arima_111(y)
    assert abs(f - y[-1]) < 5


def test_forecast_series_fallbacks(spark):
    rows = [("short", m, float(m)) for m in range(1, 5)] + [("flat", m, 7.0) for m in range(1, 10)]
    rows += [("ok", m, float(v)) for m, v in enumerate(_simulate(0.5, 0.2, 40, seed=2), start=1)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {r.k: r for r in forecast_series(df, ["k"], "t", "v", short_label="Naive",
                                           failed_label="Failed", fitted_label="ARIMA").collect()}
    assert got["short"].forecast == 4.0 and got["short"].method == "Naive"
    assert got["flat"].forecast == 7.0 and got["flat"].method == "Failed"
    assert got["ok"].method == "ARIMA" and got["ok"].points == 40
    assert got["ok"].last_period == 40

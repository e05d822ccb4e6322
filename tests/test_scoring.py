"""Backtests of the forecast, and the stored loss scorer: what they may and may not depend on."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import functions as F

from bizlens.operators import ml
from bizlens.operators.forecast import backtest_arima_111, backtest_series, forecast_arima_111
from bizlens.plans import finance, retail_ml
from bizlens.session import work_dir
from bizlens.sources.tables import read_table


def test_backtest_equals_a_fresh_forecast_from_each_origin():
    rng = np.random.default_rng(3)
    for scale in (1.0, 1e6):
        y = scale * (50 + np.cumsum(rng.normal(size=24)))
        got = backtest_arima_111(y)
        assert got[:5] == y[:5].tolist()
        assert got[5:] == pytest.approx([forecast_arima_111(y[:i]) for i in range(6, 24)], rel=1e-6)
    assert backtest_arima_111([7.0] * 9) == [7.0] * 8
    assert backtest_arima_111([1.0]) == [] and backtest_arima_111([1.0, 2.0]) == [1.0]


def test_backtest_sees_neither_later_months_nor_other_series(spark):
    rng = np.random.default_rng(4)
    rows = [(k, m, float(v)) for k in ("a", "b") for m, v in enumerate(50 + np.cumsum(rng.normal(size=14)))]

    def run(rows):
        return {(r.k, r.m): r for r in backtest_series(spark.createDataFrame(rows, "k string, m int, v double"), ["k"], "m", "v").collect()}

    before = run(rows)
    after = run([(k, m, v + 100 * (k == "b" or m >= 10)) for k, m, v in rows[::-1]])
    assert len(before) == 26 and all(r.points == m and r.last_value == rows[14 * (k == "b") + m - 1][2] for (k, m), r in before.items())
    assert all(after["a", m].forecast == before["a", m].forecast for m in range(1, 11))
    assert after["a", 11].forecast != before["a", 11].forecast


def test_category_backtest_holds_its_own_against_the_last_month(spark, sf001):
    fin = finance.prepare_ledger(read_table(spark, sf001, "ledger"))
    rows = finance.forecast_backtest(fin).collect()
    months = finance.monthly_category_expense(fin).collect()
    assert len(rows) == len(months) - len({r.category for r in months})
    long = [r for r in rows if r.months_used >= 6]
    errors = [np.mean([abs(float(getattr(r, c)) - float(r.actual)) for r in long]) for c in ("forecast", "last_value")]
    assert errors[0] <= 1.05 * errors[1] and all(r.forecast == float(r.last_value) for r in rows if r.months_used < 6)
    ends = {r.category: r.year_month for r in rows}
    earlier = fin.join(spark.createDataFrame(list(ends.items()), "category string, until string"), "category").filter("year_month < until")
    fresh = {r.category: r.forecast_debit_spending for r in finance.category_forecast(earlier).collect()}
    assert {r.category: r.forecast for r in rows if ends[r.category] == r.year_month} == pytest.approx(fresh, rel=1e-6)


def test_loss_scores_come_from_the_stored_model_alone(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    path = work_dir(spark, "loss-scorer-test")
    retail_ml.fit_loss_scorer(lines, path, trees=20, max_depth=6)
    rows = {r.row_id: r for r in retail_ml.score_losses(lines, path).collect()}
    kept = retail_ml.positive_sales(lines).filter(F.col("order_date") >= F.lit(dt.date(2024, 1, 1)))
    assert len(rows) == kept.select("row_id").distinct().count() > 100
    assert all(0 <= r.loss_probability <= 1 and r.predicted_loss == (r.loss_probability > 0.5) for r in rows.values())
    losses = np.mean([r.actual_loss for r in rows.values()])
    assert np.mean([r.predicted_loss == r.actual_loss for r in rows.values()]) >= max(losses, 1 - losses) - 0.01
    # Other profits, and fewer lines read, leave every probability as it was.
    changed = lines.withColumn("profit", -F.col("profit")).filter("row_id % 2 = 0").unionByName(lines.limit(0))
    again = {r.row_id: r for r in retail_ml.score_losses(changed, path).collect()}
    assert again and all(rows[i].loss_probability == r.loss_probability for i, r in again.items())


def test_loss_scorer_learns_as_well_from_rows_put_together(spark, sf001, monkeypatch):
    lines = read_table(spark, sf001, "order_lines")

    def right(name):
        path = work_dir(spark, name)
        retail_ml.fit_loss_scorer(lines, path, trees=20, max_depth=6)
        return retail_ml.score_losses(lines, path).agg(F.avg(F.expr("int(predicted_loss = actual_loss)"))).first()[0]

    one_by_one = right("loss-scorer-rows")
    monkeypatch.setattr(ml, "FOREST_ROWS", 2000)
    assert right("loss-scorer-bundles") >= one_by_one - 0.01


def test_forest_reads_no_more_rows_as_its_table_grows(spark, monkeypatch):
    monkeypatch.setattr(ml, "FOREST_ROWS", 500)
    fitted = []
    fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, df: fitted.append(df.agg(F.count("*"), F.sum("weight")).first()) or fit(self, df))
    for n in (5_000, 50_000):
        rows = spark.range(n).selectExpr("id % 10 as a", "id * 7 % 1000 / 8 as b", "int(id % 10 > 6 or id * 7 % 1000 > 900) as y")
        model = ml.fit_forest(rows, ["a", "b"], "y", trees=10, max_depth=6)
        assert ml.predict(model, rows, ["a", "b"]).filter("prediction <> y").count() < 0.02 * n
    assert all(read <= 500 + 10 * 64 * 2 for read, _ in fitted) and [round(total) for _, total in fitted] == [5_000, 50_000]


def test_forest_reads_few_rows_where_few_differ(spark, monkeypatch):
    monkeypatch.setattr(ml, "FOREST_ROWS", 800)
    read = []
    fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda self, df: read.append(df.agg(F.count("*"), F.sum("weight")).first()) or fit(self, df))
    rows = spark.range(10_000).selectExpr("id % 2 as a", "id % 4 as b", "int(id % 2) as y")
    model = ml.fit_forest(rows, ["a", "b"], "y", trees=5, max_depth=3)
    assert read[0][0] <= 100 + 4 and round(read[0][1]) == 10_000
    assert ml.predict(model, rows, ["a", "b"]).filter("prediction <> y").count() == 0


def test_forest_scores_rows_with_equal_bins_once(spark, monkeypatch):
    monkeypatch.setattr(ml, "FOREST_ROWS", 500)
    rows = spark.range(5_000).selectExpr("id", "id % 10 as a", "id % 20 as b", "int(id % 10 > 6) as y")
    model = ml.fit_forest(rows, ["a", "b"], "y", trees=5, max_depth=4)
    seen = []
    transform = RandomForestClassificationModel.transform
    monkeypatch.setattr(RandomForestClassificationModel, "transform", lambda self, df: seen.append(df.count()) or transform(self, df))
    scored = ml.predict(model, rows, ["a", "b"])
    assert scored.count() == scored.select("id").distinct().count() == 5_000 and seen == [20]
    assert scored.filter("prediction <> y").count() == 0


def test_models_keep_only_the_columns_that_they_read(spark):
    prepared = spark.range(100).selectExpr("id as row_id", "'o' as order_id", "id as sales", "-id as profit")
    assert retail_ml._split(prepared, ["sales", "profit"]).columns == ["sales", "profit", "is_test"]


def test_labels_are_coded_without_moving_the_rows(spark):
    rows = spark.range(1000).selectExpr("id", "if(id % 5 = 0, null, concat('k', id % 3)) as k")
    coded = ml.add_label_codes(rows, ["k"])
    assert coded.rdd.getNumPartitions() == rows.rdd.getNumPartitions()
    assert {(r.k, r.k_code) for r in coded.collect()} == {(None, None), ("k0", 0), ("k1", 1), ("k2", 2)}


def test_loss_scorer_takes_missing_and_unknown_values(spark, sf001):
    lines = read_table(spark, sf001, "order_lines")
    path = work_dir(spark, "loss-scorer-gaps")
    retail_ml.fit_loss_scorer(lines, path, trees=5, max_depth=4)
    late = lines.filter("order_date like '%/2024'").limit(3)
    odd = late.withColumns({"category": F.lit(None).cast("string"), "segment": F.lit("New"), "discount": F.lit(None).cast("decimal(4,2)"), "profit": F.lit(None).cast("decimal(18,4)")})
    assert [r.actual_loss for r in retail_ml.score_losses(odd, path).collect()] == [0] * odd.filter("sales > 0").select("row_id").distinct().count()
    with pytest.raises(ValueError, match="both losses and others"):
        retail_ml.fit_loss_scorer(lines, path + "-none", before="2000-01-01")


def test_customer_features_need_no_sorted_lines(spark):
    rows = [(3, "a", "s", 2), (1, "a", None, None), (2, "a", "t", 5), (4, "b", None, None)]
    lines = spark.createDataFrame(rows, "row_id long, customer_id string, segment string, segment_code int").selectExpr(
        "*", "cast(1 as decimal(18,4)) as sales", "cast(0 as decimal(4,2)) as discount", "1 as quantity")
    features = retail_ml.customer_features(lines)
    assert [(r.customer_id, r.segment_code) for r in features.collect()] == [("a", 5), ("b", None)]
    assert "SortAggregate" not in features._jdf.queryExecution().executedPlan().toString()

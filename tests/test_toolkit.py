"""The operators run alone: brute-force, NumPy and round-trip checks where SQL cannot state the result."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizlens.operators.keys import assign_keys
from bizlens.operators.quantiles import quantile_filter
from bizlens.operators.stats import baseline_excess, pivot_shares
from bizlens.plans import toolkit


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_assign_keys_are_consecutive_in_order(spark, partitions):
    # Made-up rows: repeated order values, a null, and rows spread over many input partitions.
    rng = np.random.default_rng(partitions)
    rows = [(int(rng.integers(0, 50)) if i % 17 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id int").repartition(7)
    got = assign_keys(df, ["g", "id"], start=10, partitions=partitions).collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert sorted(r.key for r in got) == list(range(10, 510))
    assert [(r.g, r.id) for r in sorted(got, key=lambda r: r.key)] == want


def test_pivot_shares_match_brute_force(spark):
    # Made-up ledger slice: a department with no amount, a missing currency and a negative total.
    rows = [("A", "USD", Decimal("10.00")), ("A", "EUR", Decimal("30.00")), ("A", "USD", Decimal("5.00")),
            ("B", "EUR", Decimal("-4.00")), ("C", None, Decimal("7.00")), (None, "USD", Decimal("1.00"))]
    df = spark.createDataFrame(rows, "department string, currency string, amount decimal(18,2)")
    df = df.unionByName(spark.createDataFrame([("A", "usd", Decimal("55.00"))], df.schema))
    got = {(r.department, r.currency): r for r in pivot_shares(df, "department", "currency", "amount").collect()}
    assert len(got) == 4 * 3
    assert got["A", "EUR"].amount == Decimal("30.00") and got["A", "USD"].amount == Decimal("15.00")
    assert got["A", "usd"].total == Decimal("100.00") and got["A", "usd"].share == pytest.approx(0.55)
    assert got["B", "USD"].amount == 0 and got["B", "EUR"].share == 0.0
    assert got["C", "USD"].total == 0 and got[None, "USD"].share == 1.0


def test_baseline_excess_keeps_null_groups(spark):
    rows = [("E", 1.0), ("E", 3.0), (None, 2.0), (None, 6.0), ("W", None)]
    df = spark.createDataFrame(rows, "region string, sales double")
    got = sorted((r.region or "", r.sales or 0.0, r.baseline, r.exceeds)
                 for r in baseline_excess(df, ["region"], "sales", 1.0).collect())
    assert got == [("", 2.0, 4.0, False), ("", 6.0, 4.0, True), ("E", 1.0, 2.0, False),
                   ("E", 3.0, 2.0, True), ("W", 0.0, None, False)]


def _lines(sf001):
    t = pq.read_table(f"{sf001}/order_lines.parquet", columns=["row_id", "sales", "quantity", "discount", "profit"])
    return t.to_pandas().dropna()


def test_split_is_a_fifth_and_ignores_partitioning(spark, sf001):
    split = toolkit.order_lines_split(spark, sf001)
    n = split.count()
    test = split.filter("is_test").count()
    assert abs(test / n - 0.2) < 0.02
    again = split.repartition(5).filter("is_test").select("row_id").collect()
    assert sorted(r.row_id for r in again) == sorted(r.row_id for r in split.filter("is_test").collect())


def test_linear_and_ridge_fits_match_numpy(spark, sf001):
    split = {r.row_id: r.is_test for r in toolkit.order_lines_split(spark, sf001).collect()}
    pdf = _lines(sf001)
    train = pdf[~pdf.row_id.map(split)]
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in toolkit.LINE_FEATURES])
    y = train.profit.astype(float).to_numpy()
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = [r.coefficient for r in toolkit.profit_coefficients(spark, sf001).collect()]
    assert got == pytest.approx(want, rel=1e-6, abs=1e-8)
    pen = np.eye(4)
    pen[0, 0] = 0.0
    want_ridge = np.linalg.solve(x.T @ x + pen, x.T @ y)
    got_ridge = [r.coefficient for r in toolkit.profit_ridge_coefficients(spark, sf001).collect()]
    assert got_ridge == pytest.approx(want_ridge, rel=1e-6, abs=1e-8)
    m = toolkit.profit_fit_metrics(spark, sf001).collect()[0]
    test = pdf[pdf.row_id.map(split)]
    xt = np.column_stack([np.ones(len(test))] + [test[c].astype(float) for c in toolkit.LINE_FEATURES])
    r = test.profit.astype(float).to_numpy() - xt @ want
    assert m.rows == len(test) and m.mse == pytest.approx(np.mean(r * r), rel=1e-6)
    sst = np.sum((test.profit.astype(float) - test.profit.astype(float).mean()) ** 2)
    assert m.r2 == pytest.approx(1 - np.sum(r * r) / sst, rel=1e-6)


def test_components_match_numpy(spark, sf001):
    t = pq.read_table(f"{sf001}/purchases.parquet", columns=["txn_id"] + toolkit.CUSTOMER_FEATURES).to_pandas()
    t = t.dropna()
    x = t[toolkit.CUSTOMER_FEATURES].astype(float).to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    axes = vecs[:, np.argsort(vals)[::-1][:2]]
    got = toolkit.purchase_components(spark, sf001).orderBy("txn_id").toPandas()
    want = (z - z.mean(axis=0)) @ axes
    order = np.argsort(t.txn_id.to_numpy(), kind="stable")
    for j, name in enumerate(["pc1", "pc2"]):
        a, b = got[name].to_numpy(), want[order, j]
        sign = np.sign(np.dot(a, b))
        assert np.allclose(a, sign * b, atol=1e-6)


def test_classifier_outputs_agree(spark, sf001):
    conf = {(r.actual, r.predicted): r["count"] for r in toolkit.high_spender_confusion(spark, sf001).collect()}
    acc = toolkit.high_spender_accuracy(spark, sf001).collect()[0]
    assert acc.rows == sum(conf.values()) and acc.correct == conf[(0, 0)] + conf[(1, 1)]
    scores = toolkit.high_spender_scores(spark, sf001)
    assert scores.count() == acc.rows
    rep = {r.label: r for r in toolkit.high_spender_report(spark, sf001).collect()}
    assert rep["1"].support == conf[(1, 0)] + conf[(1, 1)] and rep["accuracy"].f1 == acc.accuracy


def test_forest_beats_the_majority_class(spark, sf001):
    scored = toolkit.loss_line_scores(spark, sf001)
    s = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                   F.avg("label").alias("pos")).collect()[0]
    assert s.acc > max(s.pos, 1 - s.pos)


def test_segments_are_stable(spark, sf001):
    a = toolkit.customer_segments(spark, sf001)
    b = toolkit.customer_segments(spark, sf001)
    assert a.select("cluster").distinct().count() == 5
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_described_columns(spark, sf001):
    rows = toolkit.admissions_described(spark, sf001).collect()
    assert [r.column_name for r in rows][:3] == ["admission_id", "name", "age"]
    assert dict((r.column_name, r.data_type) for r in rows)["billing_amount"] == "double"
    assert {r.column_name for r in rows if r.null_rows} == {"medical_condition", "hospital"}


@pytest.mark.parametrize("by", [(), ("g",)])
def test_quantile_filter_matches_numpy(spark, by):
    # Made-up values: one group holds most rows and many repeats; a null value and a null group.
    rng = np.random.default_rng(3)
    rows = [("hot" if i % 3 else str(i % 5), float(rng.integers(0, 40))) for i in range(900)]
    rows += [("hot", None), (None, 5.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r.g or "", r.v) for r in quantile_filter(df, "v", 0.9, by=list(by)).collect())
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g if by else "all", []).append(v)
    want = []
    for g, v in rows:
        if v is None:
            continue
        t = np.quantile(groups[g if by else "all"], 0.9)
        if v >= t:
            want.append((g or "", v))
    assert got == sorted(want)

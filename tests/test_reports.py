"""Report packs, fitted reports and the rules they share. Rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.operators.ml import classification_report, with_split
from bizlens.operators.quantiles import exact_quantile
from bizlens.operators.stats import histogram
from bizlens.plans import customers, finance, healthcare, retail, retail_ml, university
from bizlens.session import work_root
from bizlens.sources.files import read_csv
from bizlens.sources.tables import SCHEMAS, read_table


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_one_work_folder_per_session(spark):
    assert len({work_root(spark) for _ in range(200)}) == 1


@pytest.mark.parametrize(("tables", "pack", "single"), [
    (["order_lines"], retail.report_pack, {"retail_baskets": retail.retail_baskets, "retail_category_profit": retail.retail_category_profit}),
    (["purchases"], customers.customer_report, {"cust_product_summary": customers.cust_product_summary, "cust_age_histogram": customers.cust_age_histogram}),
    (["admissions"], healthcare.admissions_report, {"health_insurer_counts": healthcare.health_insurer_counts, "health_patient_stays": healthcare.health_patient_stays}),
    (["students", "departments", "courses"], university.university_report, {"uni_course_counts": university.uni_course_counts, "uni_average_age": university.uni_average_age}),
])
def test_packs_keep_their_reports(spark, sf0001, tmp_path, tables, pack, single):
    counts = {r.report: r.rows for r in pack(*[read_table(spark, sf0001, t) for t in tables], out_dir=str(tmp_path / "out")).collect()}
    for name, job in single.items():
        kept, wanted = spark.read.parquet(str(tmp_path / "out" / name)), job(spark, sf0001)
        assert kept.columns == wanted.columns
        assert rows_of(kept) == rows_of(wanted) and counts[name] == wanted.count() > 0


def test_finance_pack_writes_every_report(spark, sf0001, tmp_path):
    counts = finance.report_pack(read_table(spark, sf0001, "ledger"), str(tmp_path)).collect()
    assert len(counts) >= 25 and all((tmp_path / r.report).is_dir() for r in counts)


def ledger(spark, rows):
    """Ledger rows (id, day of January 2023, type, amount, category) with the other columns fixed."""
    full = [(i, dt.date(2023, 1, day), "Operating", "IT", kind, category, Decimal(amount), "USD", "AP1", dt.datetime(2023, 2, 1))
            for i, day, kind, amount, category in rows]
    return finance.prepare_ledger(spark.createDataFrame(full, SCHEMAS["ledger"]))


def test_copies_are_no_second_payment(spark):
    rows = [(1, 3, "Debit", 50, "Rent"), (2, 5, "debit ", 50, "Rent"), (3, 20, "Debit", 50, "Rent"), (4, 7, "Debit", 9, "Rent")]
    for table in (rows, rows + [rows[0], rows[3], rows[3]]):
        assert [(r.txn_id, r.matches) for r in finance.duplicate_payments(ledger(spark, table)).collect()] == [(1, 1), (2, 1)]


def test_policy_over_labels_that_differ_in_case(spark):
    rows = [(1, 1, "Credit", 60, "A"), (2, 1, "credit", 30, "A"), (3, 1, "Debit", 10, "A"), (4, 1, "Debit", 5, "B")]
    got = {(r.category, r.txn_type): (r.amount, r.policy_flag) for r in finance.type_policy(ledger(spark, rows)).collect()}
    assert len(got) == 6 and got["A", "Credit"] == (60, "Review (high credit share)") and got["B", "credit"] == (0, "OK")
    none = finance.type_policy(ledger(spark, rows[2:])).collect()
    assert {r.policy_flag for r in none} == {"No Credit column found"}
    assert finance.type_policy(ledger(spark, rows).limit(0)).count() == 0


def test_copies_of_a_stay_are_one_stay(spark, sf0001):
    stays = read_table(spark, sf0001, "admissions").dropDuplicates(["admission_id"])
    once = rows_of(healthcare.readmissions(stays))
    assert rows_of(healthcare.readmissions(stays.unionByName(stays.filter("admission_id % 3 = 0")))) == once


@pytest.mark.parametrize("values", [[0.0] * 600 + [1.0] * 600, [0.0] * 601 + [1.0] * 600, list(range(999)), [5.0] * 9, [1.0, 1.0 + 2**-52] * 300])
def test_quantiles_settle_between_frequent_values(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.0, 0.5, 0.9, 1.0):
        assert exact_quantile(df, "v", q, max_bracket=10, buckets=8).first().threshold == pytest.approx(np.quantile(values, q), rel=1e-15)


def test_values_on_histogram_edges(spark):
    df = spark.createDataFrame([(a,) for a in range(18, 63)], "age int")
    for r in histogram(df, "age", 20).collect():
        inside = [a for a in range(18, 63) if r.lower <= a and (a < r.upper or r.bin == 19)]
        assert r.rows == len(inside)


def test_line_breaks_inside_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines, ""quoted"""\n2,plain\n')
    rows = read_csv(spark, str(tmp_path / "a.csv"), spark.createDataFrame([], "id int, note string").schema)
    assert rows_of(rows) == [(1, 'two\nlines, "quoted"'), (2, "plain")]
    (tmp_path / "b.csv").write_text("id,note\nx,y\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, str(tmp_path / "b.csv"), rows.schema).collect()


def test_classification_report_by_hand(spark):
    confusion = spark.createDataFrame([(0, 0, 6), (0, 1, 2), (1, 0, 1), (1, 1, 1), (2, 0, 0)], "actual int, predicted int, count long")
    got = {r.label: r for r in classification_report(confusion).collect()}
    assert list(got) == ["0", "1", "2", "accuracy", "macro avg", "weighted avg"]
    assert (got["0"].precision, got["0"].recall, got["1"].precision) == (pytest.approx(6 / 7), 0.75, pytest.approx(1 / 3))
    assert (got["2"].precision, got["2"].recall, got["2"].f1, got["2"].support) == (0, 0, 0, 0)
    assert got["accuracy"].f1 == 0.7 and got["macro avg"].recall == pytest.approx((0.75 + 0.5) / 3)
    assert got["weighted avg"].recall == pytest.approx(0.7)


def test_test_rows_have_their_share(spark):
    for n in (50, 1600):
        assert with_split(spark.range(n), ["id"], 0.2, 42).filter("is_test").count() == pytest.approx(0.2 * n, abs=1)


def test_linear_reports_equal_a_refit(spark, sf0001):
    lines = retail.prepare_order_lines(read_table(spark, sf0001, "order_lines"))
    names = ["sales", "quantity", "discount"]
    table = lines.dropna(subset=[*names, "profit"]).select(*[F.col(c).cast("double") for c in names], F.col("profit").cast("double")).toPandas()
    r2 = retail.retail_profit_r2(spark, sf0001).first().asDict()
    assert 0.19 <= r2["test_rows"] / (r2["test_rows"] + r2["train_rows"]) <= 0.21
    scaled = (table - table.mean()) / table.std(ddof=0)
    beta = np.linalg.lstsq(scaled[names].to_numpy(), scaled["profit"].to_numpy(), rcond=None)[0]
    drivers = [r.asDict() for r in retail.retail_profit_drivers(spark, sf0001).collect()]
    got = sorted(abs(v) for r in drivers for k, v in r.items() if isinstance(v, float) and "coef" in k)
    assert got == pytest.approx(sorted(abs(beta)), rel=1e-6)


def test_strict_preparation_stops_on_a_bad_date(spark, sf0001):
    lines = read_table(spark, sf0001, "order_lines")
    assert retail_ml.prepare(lines).count() > 0
    with pytest.raises(Exception, match="(?i)date|parse"):
        retail_ml.prepare(lines.limit(20).withColumn("order_date", F.lit("31/31/2023"))).collect()


def test_classifiers_beat_the_majority(spark, sf001):
    matrix = retail_ml.retail_ml_loss(spark, sf001).collect()
    total = sum(r["count"] for r in matrix)
    assert matrix[0].accuracy >= max(sum(r["count"] for r in matrix if r.actual == a) for a in (0, 1)) / total - 0.01
    models = customers.cust_high_value_models(spark, sf001).collect()
    forest = [r for r in models if r.model == "forest"]
    right = sum((r.pred_0, r.pred_1)[r.actual] for r in forest) / sum(r.support for r in forest)
    assert right >= max(r.support for r in forest) / sum(r.support for r in forest) - 0.01

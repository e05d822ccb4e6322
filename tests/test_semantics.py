"""Hand-computed cases for the rules a naive version gets wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from bizlens.functions.dates import parse_date, require_parseable
from bizlens.operators.quantiles import approx_quantile, exact_quantile
from bizlens.operators.stats import histogram, trend_slope
from bizlens.plans import customers, enrollment, finance, healthcare, retail, university

LEDGER = (
    "txn_id bigint, txn_date date, account_name string, department string, txn_type string, "
    "category string, amount decimal(18,2), currency string, approved_by string, posted_at timestamp"
)


def ledger(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(txn_id=i + 1, txn_date=dt.date(2024, 1, 15), account_name="Operating", department="Ops",
                 txn_type="Debit", category="Travel", amount=Decimal("10.00"), currency="USD",
                 approved_by="A1", posted_at=dt.datetime(2024, 1, 15))
        d.update(r)
        full.append(tuple(d[k] for k in d))
    return finance.prepare_ledger(spark.createDataFrame(full, LEDGER))


def test_flags_and_signed_amount(spark):
    fin = ledger(spark, [
        {"txn_type": " CREDIT ", "amount": Decimal("100.00")},
        {"txn_type": "Transfer", "amount": Decimal("30.00")},
        {"txn_type": None, "amount": Decimal("5.00")},
        {"txn_type": "debit\t", "amount": Decimal("7.00")},
    ])
    rows = {r.txn_id: r for r in fin.collect()}
    assert rows[1].is_credit and not rows[1].is_debit
    assert rows[3].is_credit is False and rows[3].is_debit is False
    assert rows[4].is_debit
    t = finance.monthly_trends(fin).collect()[0]
    assert t.income == Decimal("100.00") and t.spending == Decimal("7.00")
    assert t.net_cash_flow == Decimal("58.00")


def test_missing_columns_and_null_dates(spark):
    df = spark.createDataFrame([(1,)], "txn_id bigint")
    with pytest.raises(ValueError, match=r"\['account_name', 'amount'"):
        finance.prepare_ledger(df)
    raw = ledger(spark, [{}]).drop("year_month", "quarter", "is_credit", "is_debit", "signed_amount")
    bad = raw.withColumn("txn_date", F.lit(None).cast("date"))
    with pytest.raises(ValueError, match="without txn_date"):
        finance.prepare_ledger(bad)


def test_budget_baseline_is_exact(spark):
    fin = ledger(spark, [
        {"txn_date": dt.date(2024, 1, 5), "amount": Decimal("90.00")},
        {"txn_date": dt.date(2024, 2, 5), "amount": Decimal("110.00")},
    ])
    rows = finance.budget_baseline(fin).collect()
    assert [r.overshoot for r in rows] == [False, False]
    assert rows[0].budget_baseline == pytest.approx(110.0)


def test_zscores_population_and_sample(spark):
    fin = ledger(spark, [{"amount": Decimal(v)} for v in ("1.00", "2.00", "3.00")] +
                 [{"category": "Solo", "amount": Decimal("4.00")}])
    act = finance.department_activity(fin).collect()
    assert act[0].txn_count_z == 0.0
    ab = finance.abnormal_transactions(fin, z=0.5).collect()
    zs = sorted(r.z for r in ab)
    assert zs == pytest.approx([-1.0, 1.0], abs=1e-6)


def test_exact_quantile_small_case(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ("1", "2", "3", "10")], "x decimal(18,2)")
    t = exact_quantile(df, "x", 0.9).collect()[0].threshold
    assert float(t) == pytest.approx(7.9)


@pytest.mark.parametrize("q", [0.0, 0.37, 0.5, 0.9, 0.99, 1.0])
def test_exact_quantile_matches_numpy_with_skew(spark, q):
    rng = np.random.default_rng(7)
    hot = rng.integers(0, 5, 3000)
    tail = rng.lognormal(3, 2, 2000).round(2)
    values = np.concatenate([hot, tail])
    groups = ["hot"] * len(hot) + ["tail"] * len(tail)
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)], "g string, x double")
    got = {r.g: r.threshold for r in exact_quantile(df, "x", q, by=["g"], max_bracket=50, buckets=16).collect()}
    assert got["hot"] == pytest.approx(np.quantile(hot, q))
    assert got["tail"] == pytest.approx(np.quantile(tail, q))
    whole = exact_quantile(df, "x", q, max_bracket=50, buckets=16).collect()[0].threshold
    assert whole == pytest.approx(np.quantile(values, q))


def test_approx_quantile_rank_error(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(v,) for v in vals], "x int")
    t = approx_quantile(df, "x", 0.99, accuracy=10_000).collect()[0].threshold
    assert abs(t - 9900) <= 10


def test_trend_slope_and_flat(spark):
    df = spark.createDataFrame(
        [("a", "2024-01", Decimal("10")), ("a", "2024-02", Decimal("20")), ("a", "2024-06", Decimal("30")),
         ("b", "2024-01", Decimal("5")), ("b", "2024-03", Decimal("5")), ("c", "2024-01", Decimal("9"))],
        "k string, m string, y decimal(28,2)",
    )
    got = {r.k: (r.slope, r.slope_sign) for r in trend_slope(df, ["k"], "m", "y").collect()}
    assert got["a"] == (pytest.approx(10.0), 1)
    assert got["b"] == (0.0, 0)
    assert got["c"] == (0.0, 0)


def test_day_first_dates(spark):
    df = spark.createDataFrame(
        [("8/11/2016",), ("08/11/2016",), ("31/02/2016",), ("4/15/2016",), ("",), (None,), ("001/1/2019",)], "d string"
    )
    got = [r.p for r in df.select(parse_date("d").alias("p")).collect()]
    assert got == [dt.date(2016, 11, 8), dt.date(2016, 11, 8), None, None, None, None, None]
    with pytest.raises(ValueError, match="unparseable"):
        require_parseable(df, ["d"])


def test_histogram_edges_and_single_value(spark):
    df = spark.createDataFrame([(v,) for v in (0, 5, 10, 10)], "x int")
    h = histogram(df, "x", bins=2).collect()
    assert [(r.lower, r.upper, r.rows) for r in h] == [(0.0, 5.0, 1), (5.0, 10.0, 3)]
    one = histogram(spark.createDataFrame([(3,), (3,)], "x int"), "x").collect()
    assert [(r.lower, r.upper, r.rows) for r in one] == [(2.5, 3.5, 2)]


def test_spending_segments_keep_empty_bands(spark):
    p = spark.createDataFrame(
        [(1, 10, Decimal("100.00"), Decimal("5.00"), 5), (2, 11, Decimal("200.00"), Decimal("7.00"), 45)],
        "txn_id bigint, customer_id bigint, annual_income decimal(18,2), purchase_amount decimal(18,2), spending_score int",
    )
    got = [(r.segment, r.customer_count) for r in customers.spending_segments(p).collect()]
    assert got == [("Low", 1), ("Medium", 1), ("High", 0)]


def test_first_line_order_survives_partitioning(spark):
    # Made-up order lines for the test.
    rows = [(3, "o1", "p3"), (1, "o1", "p1"), (2, "o1", "p2"), (2, "o1", "p2")]
    df = spark.createDataFrame(rows, "row_id bigint, order_id string, product_name string").repartition(4)
    got = retail.baskets(df).collect()[0].products
    assert got == ["p1", "p2", "p2", "p3"]


def test_money_rounds_half_away_from_zero(spark):
    adm = spark.createDataFrame(
        [(1, "H", "Ins", 1.005), (2, "H", "Ins", 1.005)],
        "admission_id bigint, hospital string, insurance_provider string, billing_amount double",
    )
    per_row = adm.select(healthcare.money("billing_amount", 2).alias("m")).collect()
    assert per_row[0].m == Decimal("1.01")
    total = healthcare.insurer_billing_total(adm).collect()[0].total_amount
    assert total == Decimal("2.01")


def test_age_ranking_keeps_count_above_age(spark):
    ages = [1, 1, 2, 2, 2, 5, 5, 5]
    adm = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [(r.age, r.ranking) for r in healthcare.age_ranking(adm).collect()]
    assert got == [(2, 1), (1, 2)]


def test_donor_matching_age_bounds_and_ranking(spark):
    # Made-up admission rows for the test.
    rows = [
        (1, "Dana", 19, "O-", "H1"), (2, "Dora", 20, "O-", "H1"), (3, "Dian", 40, "O-", "H2"),
        (4, "Dell", 41, "O-", "H1"), (5, "Dune", 30, "O-", None), (6, "Mora", 50, "AB+", "H2"),
        (7, "Mori", 51, "ab+", "H1"), (8, "Xeno", 52, "AB+", "H1"),
    ]
    adm = spark.createDataFrame(rows, "admission_id bigint, name string, age int, blood_type string, hospital string")
    pairs = healthcare.blood_matches(adm, "^mor").collect()
    assert sorted((r.donor_id, r.receiver_id) for r in pairs) == [(2, 6), (2, 7), (3, 6), (3, 7)]
    ranked = healthcare.ranked_blood_matches(adm, "^mor", k=1).collect()
    assert sorted((r.receiver_id, r.donor_id, r.same_hospital) for r in ranked) == [(6, 3, True), (7, 2, True)]


@pytest.mark.parametrize("k", [1, 3, 5])
def test_ranked_donors_match_brute_force(spark, k):
    # Made-up admissions: one hospital holds most donors and the lowest ids, so
    # recipients elsewhere must reach past it for their other-hospital donors.
    rng = np.random.default_rng(k)
    hospitals = ["H0"] * 6 + ["H1", "H2", "H3", None]
    rows = []
    for i in range(300):
        hot = i < 40
        blood = "O-" if hot or rng.random() < 0.5 else rng.choice(["AB+", "ab+", "A+"])
        hosp = "H0" if hot else hospitals[rng.integers(len(hospitals))]
        name = ("Mor" if rng.random() < 0.7 else "Lee") + str(i)
        rows.append((i + 1, name, int(rng.integers(15, 45)), str(blood), hosp))
    adm = spark.createDataFrame(rows, "admission_id bigint, name string, age int, blood_type string, hospital string")
    donors = [r for r in rows if r[3] == "O-" and 20 <= r[2] <= 40 and r[4] is not None]
    want = set()
    for rid, name, _, blood, hosp in rows:
        if blood.lower() != "ab+" or not name.lower().startswith("mor") or hosp is None:
            continue
        ranked = sorted(donors, key=lambda d: (d[4] != hosp, d[0]))[:k]
        want |= {(rid, i + 1, d[0], d[4] == hosp) for i, d in enumerate(ranked)}
    got = {(r.receiver_id, r.rank, r.donor_id, r.same_hospital)
           for r in healthcare.ranked_blood_matches(adm, "^mor", k=k).collect()}
    assert got == want and len(want) > 0


def university_seed(spark):
    # Made-up sample departments, students and enrolments.
    departments = spark.createDataFrame(
        [(1, "Computer Science"), (2, "Mechanical Engineering"), (3, "Electrical Engineering")],
        "department_id int, department_name string",
    )
    students = spark.createDataFrame(
        [(1, "Alice Johnson", 21, 1), (2, "Bob Smith", 22, 2), (3, "Charlie Brown", 20, 1),
         (4, "David White", 23, 3), (5, "Emma Watson", 21, 2)],
        "student_id bigint, name string, age int, department_id int",
    )
    names = ["Database Management", "Operating Systems", "Thermodynamics", "Digital Circuits",
             "Artificial Intelligence", "Heat Transfer", "Power Systems", "Data Structures",
             "Fluid Mechanics", "Machine Learning"]
    owners = [1, 1, 2, 3, 1, 2, 4, 3, 5, 1]
    courses = spark.createDataFrame(
        [(i + 1, n, s) for i, (n, s) in enumerate(zip(names, owners))],
        "course_id bigint, course_name string, student_id bigint",
    )
    return students, departments, courses


def test_university_answers(spark):
    s, d, c = university_seed(spark)
    assert [r.name for r in university.students_in_course(s, c).collect()] == ["Alice Johnson"]
    sizes = {r.department_name: r.student_count for r in university.department_sizes(s, d).collect()}
    assert sizes == {"Computer Science": 2, "Mechanical Engineering": 2, "Electrical Engineering": 1}
    assert [r.course_name for r in university.courses_of_student(s, c, "alice johnson").collect()] == [
        "Database Management", "Operating Systems", "Artificial Intelligence", "Machine Learning"]
    multi = {r.name: r.course_count for r in university.multi_course_students(s, c).collect()}
    assert multi == {"Alice Johnson": 4, "Bob Smith": 2, "Charlie Brown": 2}
    ages = {r.department_name: r.avg_age for r in university.average_age(s, d).collect()}
    assert ages == {"Computer Science": 20.5, "Mechanical Engineering": 21.5, "Electrical Engineering": 23.0}
    assert university.largest_department(s, d).collect()[0].department_name == "Computer Science"
    assert university.unenrolled_students(s, c).count() == 0
    counts = [r.total_courses for r in university.course_counts(s, c).collect()]
    assert counts == [4, 2, 2, 1, 1]
    found = [r.name for r in university.department_course_search(s, d, c).collect()]
    assert found == ["Alice Johnson", "Charlie Brown"]
    rules = {r.rule: r.violations for r in university.integrity(s, d, c).collect()}
    assert len(rules) == 9 and set(rules.values()) == {0}


def test_integrity_finds_planted_violations(spark):
    s, d, c = university_seed(spark)
    s2 = s.unionByName(spark.createDataFrame([(1, "x" * 101, None, 9)], s.schema))
    c2 = c.unionByName(spark.createDataFrame([(99, "Big data", 77), (100, "Optics", None)], c.schema))
    rules = {r.rule: r.violations for r in university.integrity(s2, d, c2).collect()}
    assert rules["students_pk"] == 2
    assert rules["student_name_rule"] == 1
    assert rules["student_age_not_null"] == 1
    assert rules["student_department_fk"] == 1
    assert rules["course_student_fk"] == 1
    assert rules["courses_pk"] == 0


def test_type_policy_separates_raw_types(spark):
    fin = ledger(spark, [
        {"txn_type": "Credit", "amount": Decimal("50.00")},
        {"txn_type": "credit", "amount": Decimal("10.00")},
        {"txn_type": "Debit", "amount": Decimal("40.00")},
    ])
    rows = finance.type_policy(fin).collect()
    assert sorted(r.txn_type for r in rows) == ["Credit", "Debit", "credit"]
    assert {r.policy_flag for r in rows} == {"Review (high credit share)"}
    no_credit = finance.type_policy(ledger(spark, [{"txn_type": "Debit"}])).collect()
    assert no_credit[0].policy_flag == "No Credit column found"


def test_spend_forecast_without_debits(spark):
    fin = ledger(spark, [{"txn_type": "Credit"}])
    row = finance.spend_forecast(fin, as_of="2025-03-10").collect()
    assert [(r.last_observed_month, r.forecast_month, r.forecast_debit_spending) for r in row] == [
        ("2025-03", "2025-04", 0.0)]
    few = ledger(spark, [{"txn_date": dt.date(2024, m, 1), "amount": Decimal(str(10 * m))} for m in range(1, 6)])
    r = finance.spend_forecast(few).collect()[0]
    assert r.forecast_debit_spending == 50.0 and r.method.startswith("Naive")


def test_product_pairs_wide_baskets_match_pairwise_count(spark):
    # Made-up baskets; order "w" and "v" are wide when the limit is 2 products.
    rows = [("o1", "a"), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o2", "c"), ("w", "a"), ("w", "b"),
            ("w", "c"), ("w", "d"), ("v", "c"), ("v", "d"), ("v", "e"), ("o3", "d"), ("o3", "e")]
    lines = spark.createDataFrame([(i, o, p) for i, (o, p) in enumerate(rows)], "row_id bigint, order_id string, product_name string")
    cols = ["product_a", "product_b", "orders_together", "support", "confidence_ab", "confidence_ba", "lift"]
    for min_orders in (1, 2):
        plain = sorted(tuple(r) for r in retail.product_pairs(lines, min_orders, block=100).select(cols).collect())
        split = sorted(tuple(r) for r in retail.product_pairs(lines, min_orders, block=2).select(cols).collect())
        assert plain == split
    counts = {(r.product_a, r.product_b): r.orders_together for r in retail.product_pairs(lines, 2).collect()}
    assert counts == {("a", "b"): 3, ("a", "c"): 2, ("b", "c"): 2, ("c", "d"): 2, ("d", "e"): 2}


def test_exact_quantile_settles_single_value_brackets(spark):
    df = spark.createDataFrame([(1.0,)] * 300 + [(2.0,)] * 5 + [(0.5,)] * 2, "x double")
    got = exact_quantile(df, "x", 0.5, max_bracket=10, buckets=4).collect()[0].threshold
    assert got == 1.0


def test_user_sessions_by_event_time(spark):
    def ts(day, hour):
        return dt.datetime(2024, 3, day, hour)

    rows = [
        (1, "u1", "update", ts(1, 8)),    # before the first login: in no session
        (2, "u1", " login ", ts(1, 9)),
        (3, "u1", "INSERT", ts(1, 22)),
        (4, "u1", "LOGOUT", ts(2, 1)),    # the session crosses midnight
        (5, "u1", "DELETE", ts(2, 2)),    # after the logout, before the next login
        (6, "u1", "LOGIN", ts(3, 9)),     # never closed
        (7, "u1", "UPDATE", ts(3, 10)),
        (8, "u2", "LOGIN", ts(1, 9)),
        (9, None, "LOGIN", ts(1, 9)),
        (10, "u2", "LOGOUT", None),
    ]
    # Arrival order differs from event order.
    log = spark.createDataFrame(list(reversed(rows)),
                                "audit_id bigint, user_id string, action_type string, action_timestamp timestamp")
    got = {(r.user_id, r.session_no): r for r in enrollment.user_sessions(log).collect()}
    assert sorted(got) == [("u1", 1), ("u1", 2), ("u2", 1)]
    first = got[("u1", 1)]
    assert first.login_at == ts(1, 9) and first.logout_at == ts(2, 1)
    assert first.duration_seconds == 16 * 3600.0
    assert (first.actions, first.actions_after_logout) == (1, 1)
    second = got[("u1", 2)]
    assert second.logout_at is None and second.duration_seconds is None
    assert (second.actions, second.actions_after_logout) == (1, 0)
    assert got[("u2", 1)].logout_at is None


def test_sessions_of_a_user_with_all_events_in_one_hour(spark):
    names = ["LOGIN", "UPDATE", "UPDATE", "LOGOUT", "DELETE"]
    start = dt.datetime(2024, 3, 1, 9)
    rows = [(i, "busy", names[i * i % 7 % 5], start + dt.timedelta(seconds=i // 4)) for i in range(4000)] + [(9999, "calm", "LOGIN", start)]
    want, session = [], None
    for _, user, act, at in rows:
        if act == "LOGIN":
            session = [user, at, None, 0, 0]
            want.append(session)
        elif session and act == "LOGOUT":
            session[2] = session[2] or at
        elif session:
            session[4 if session[2] else 3] += 1
    log = spark.createDataFrame(rows[::-1], "audit_id bigint, user_id string, action_type string, action_timestamp timestamp")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        slices = enrollment.event_slices(log.withColumn("_act", F.col("action_type"))).where("user_id = 'busy'").groupBy("_slice").count().collect()
        got = enrollment.user_sessions(log).orderBy("user_id", "session_no").collect()
    finally:
        spark.conf.set(merge, before)
    assert len(slices) > 2 and max(r["count"] for r in slices) < 2000
    assert [[r.user_id, r.login_at, r.logout_at, r.actions, r.actions_after_logout] for r in got] == want


def test_discrepancy_resolution_quantiles(spark):
    def d(day):
        return dt.date(2024, 1, day)

    rows = [(1, "A", d(1), d(2)), (2, "A", d(1), d(5)), (3, "A", d(1), d(11)),
            (4, "A", d(10), d(1)), (5, "A", d(1), None), (6, None, d(1), d(3))]
    df = spark.createDataFrame(rows, "discrepancy_id bigint, issue_type string, reported_on date, resolved_on date")
    got = {r.issue_type: r for r in enrollment.discrepancy_resolution(df).collect()}
    a = got["A"]
    assert (a.issues, a.open_issues, a.invalid_dates, a.resolved_issues) == (5, 1, 1, 3)
    assert a.median_days == 4.0 and a.p90_days == pytest.approx(4 + 0.8 * 6)
    assert got[None].median_days == 2.0


def test_readmissions_match_brute_force(spark):
    # Made-up stays: one patient (in several letter cases) holds a third of the
    # rows, some rows repeat, some dates are missing or reversed.
    rng = np.random.default_rng(7)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(600):
        hot = i % 3 == 0
        name = rng.choice(["ann lee", "ANN LEE", " Ann Lee"]) if hot else f"p{rng.integers(40)}"
        age = 50 if hot else int(rng.integers(30, 33))
        adm_day = int(rng.integers(0, 200))
        stay = int(rng.integers(-2, 10))
        a = None if rng.random() < 0.03 else base + dt.timedelta(days=adm_day)
        d = None if rng.random() < 0.05 else base + dt.timedelta(days=adm_day + stay)
        row = (i + 1, str(name), age, a, d, str(rng.choice(["H1", "H2"])), str(rng.choice(["Flu", "Asthma"])))
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    rows.append((9999, None, 40, base, base, "H1", "Flu"))
    adm = spark.createDataFrame(
        rows, "admission_id bigint, name string, age int, date_of_admission date, discharge_date date, "
              "hospital string, medical_condition string")
    keyed = [(n, (r[1].strip().lower(), r[2]), r) for n, r in enumerate(dict.fromkeys(rows)) if r[1] is not None]
    want = {}
    for n, key, r in keyed:
        if r[4] is None:
            continue
        again = any(m != n and k == key and o[3] is not None and 0 <= (o[3] - r[4]).days <= 30
                    for m, k, o in keyed)
        g = want.setdefault((r[5], r[6]), [0, 0, set()])
        g[0] += 1
        if again:
            g[1] += 1
            g[2].add(key)
    got = {(r.hospital, r.medical_condition): r for r in healthcare.readmissions(adm).collect()}
    assert set(got) == set(want)
    for k, (n, re, pats) in want.items():
        r = got[k]
        assert (r.discharges, r.readmissions, r.readmitted_patients) == (n, re, len(pats))
        assert r.readmission_rate_pct == round(100.0 * re / n, 2)
    assert sum(g[1] for g in want.values()) > 0


def test_margin_trend_uses_calendar_months(spark):
    # Made-up monthly lines: March has no orders (a gap) and May sells nothing.
    rows = [
        ("A", "East", 2024, 1, Decimal("100"), Decimal("30")),
        ("A", "East", 2024, 2, Decimal("60"), Decimal("20")),
        ("A", "East", 2024, 2, Decimal("40"), Decimal("8")),
        ("A", "East", 2024, 4, Decimal("50"), Decimal("12")),
        ("A", "East", 2024, 5, Decimal("0"), Decimal("-5")),
        ("B", "East", 2024, 1, Decimal("10"), Decimal("1")),
        ("B", None, 2024, 1, Decimal("10"), Decimal("1")),
    ]
    lines = spark.createDataFrame(
        rows, "category string, region string, year int, month int, sales decimal(18,4), profit decimal(18,4)")
    got = {r.category: r for r in retail.category_region_margin_trend(lines).collect()}
    a = got["A"]
    assert a.months == 3 and a.first_month == dt.date(2024, 1, 1) and a.last_month == dt.date(2024, 4, 1)
    assert a.margin_slope == pytest.approx(-0.02) and a.slope_pts_per_year == pytest.approx(-24.0)
    assert a.eroding and a.overall_margin == pytest.approx(65 / 250)
    assert got["B"].margin_slope is None and got["B"].eroding is None
    assert len(got) == 2


def test_cohort_retention_counts_customers_once_per_month(spark):
    # Made-up order lines: c1 orders many times in December and again in February,
    # c2 only in December, c3 starts in January; a line without customer is ignored.
    rows = [("c1", 2023, 12)] * 50 + [("c1", 2024, 2), ("c2", 2023, 12), ("c3", 2024, 1), ("c3", 2024, 1),
                                      (None, 2024, 1)]
    lines = spark.createDataFrame(rows, "customer_id string, year int, month int")
    got = [(r.cohort_month, r.months_since, r.customers, r.cohort_size, r.retention_pct)
           for r in retail.cohort_retention(lines).collect()]
    assert got == [
        (dt.date(2023, 12, 1), 0, 2, 2, 100.0),
        (dt.date(2023, 12, 1), 2, 1, 2, 50.0),
        (dt.date(2024, 1, 1), 0, 1, 1, 100.0),
    ]


def test_duplicate_payments_window_edges(spark):
    fin = ledger(spark, [
        {"txn_date": dt.date(2024, 3, 1), "amount": Decimal("99.00")},
        {"txn_date": dt.date(2024, 3, 4), "amount": Decimal("99.00")},   # 3 days later: a match
        {"txn_date": dt.date(2024, 3, 8), "amount": Decimal("99.00")},   # 4 days after the last: none
        {"txn_date": dt.date(2024, 3, 8), "amount": Decimal("99.00"), "currency": "EUR"},
        {"txn_date": dt.date(2024, 5, 1), "amount": Decimal("12.00")},
        {"txn_date": dt.date(2024, 5, 1), "amount": Decimal("12.00")},   # a repeated row
        {"txn_date": dt.date(2024, 5, 2), "amount": Decimal("12.00"), "txn_type": "Credit"},
    ])
    got = sorted((r.txn_id, r.matches) for r in finance.duplicate_payments(fin).collect())
    assert got == [(1, 1), (2, 1), (5, 1), (6, 1)]


def test_discount_elasticity_slope(spark):
    # Made-up lines: Chairs sell two more units per ten discount points; Paper's discount never varies.
    rows = [("Chairs", Decimal("0.00"), 3), ("Chairs", Decimal("0.10"), 5), ("Chairs", Decimal("0.20"), 7),
            ("Chairs", None, 40), ("Paper", Decimal("0.20"), 2), ("Paper", Decimal("0.20"), 4)]
    lines = spark.createDataFrame(rows, "sub_category string, discount decimal(4,2), quantity int")
    got = {r.sub_category: r for r in retail.discount_elasticity(lines).collect()}
    assert got["Chairs"].lines == 3 and got["Chairs"].units_per_discount == pytest.approx(20.0)
    assert got["Chairs"].units_per_10pt_discount == pytest.approx(2.0)
    assert got["Paper"].units_per_discount is None and got["Paper"].mean_quantity == 3.0

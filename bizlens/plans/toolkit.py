"""The reusable operators, each applied on its own to an input table.

The reports in the other modules combine these steps; here each one runs
alone over a whole table, the form a data team uses to check one step, reuse
it in a new report or time it. Each job takes ``(spark, tables_dir)``.
Column helpers return the transformed rows, sinks the rows they read back,
fits their coefficients or held-out scores.

``*_SQL`` constants state the jobs in DuckDB SQL over views named after the
tables; the fits and the hashed split have none.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.bins import bin_column, flag
from bizlens.functions.dates import parse_date, unparseable_dates
from bizlens.operators.keys import assign_keys
from bizlens.operators.ml import (
    classification_report, confusion_counts, fit_forest, fit_least_squares, fit_logistic, kmeans_labels,
    label_codes, linear_prediction, predict, principal_axes, project, regression_metrics, standardize,
    with_split,
)
from bizlens.operators.quality import (
    column_rule_violations, foreign_key_violations, primary_key_violations, require_columns,
)
from bizlens.operators.quantiles import quantile_filter
from bizlens.operators.stats import (
    baseline_excess, gaussian_density, histogram, keep_top_groups, pivot_shares, share_of_total,
    trend_slope, value_counts, with_group_zscore,
)
from bizlens.plans.healthcare import describe_table
from bizlens.session import work_dir
from bizlens.sources.catalog import append_rows, create_table, table_row_counts
from bizlens.sources.files import read_csv, write_reports
from bizlens.sources.tables import SCHEMAS, read_table

DATABASE = "bizlens_tables"

# Age bands of the customer purchases: right-closed edges and their labels.
AGE_EDGES = (0, 25, 35, 45, 55, 65, 120)
AGE_LABELS = ("up to 25", "26-35", "36-45", "46-55", "56-65", "over 65")

LINE_FEATURES = ["sales", "quantity", "discount"]
CUSTOMER_FEATURES = ["age", "annual_income", "spending_score"]
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --------------------------------------------------------------------------- sources, sinks and load checks

def ledger_columns_checked(spark, tables_dir):
    """The ledger, after checking it has every column the finance reports use (no job starts)."""
    ledger = _t(spark, tables_dir, "ledger")
    require_columns(ledger, [f.name for f in SCHEMAS["ledger"].fields])
    return ledger


LEDGER_COLUMNS_CHECKED_SQL = "SELECT * FROM ledger"


def order_line_reports_written(spark, tables_dir):
    """Write three order-line summaries as CSV reports and read them back: (report, rows_written, rows_read)."""
    lines = _t(spark, tables_dir, "order_lines")
    reports = {
        "sales_by_category": lines.groupBy("category", "sub_category").agg(F.sum("sales").alias("sales")),
        "sales_by_region": lines.groupBy("region").agg(F.sum("sales").alias("sales")),
        "sales_by_ship_mode": lines.groupBy("ship_mode").agg(F.sum("sales").alias("sales")),
    }
    out_dir = work_dir(spark, "toolkit_reports")
    written = write_reports(spark, reports, out_dir)
    back = None
    for name in reports:
        one = read_csv(spark, f"{out_dir}/{name}").agg(F.count("*").alias("rows_read")).select(
            F.lit(name).alias("report"), "rows_read"
        )
        back = one if back is None else back.unionByName(one)
    return written.withColumnRenamed("rows", "rows_written").join(back, "report").select(
        "report", "rows_written", "rows_read"
    )


ORDER_LINE_REPORTS_WRITTEN_SQL = """
SELECT 'sales_by_category' AS report, count(*) AS rows_written, count(*) AS rows_read
FROM (SELECT DISTINCT category, sub_category FROM order_lines)
UNION ALL SELECT 'sales_by_region', count(*), count(*) FROM (SELECT DISTINCT region FROM order_lines)
UNION ALL SELECT 'sales_by_ship_mode', count(*), count(*) FROM (SELECT DISTINCT ship_mode FROM order_lines)
"""


def tables_loaded(spark, tables_dir):
    """Create a typed catalog table for every input, append its rows by name, and count them back."""
    names = sorted(SCHEMAS)
    for name in names:
        create_table(spark, DATABASE, name, SCHEMAS[name])
        append_rows(spark, f"{DATABASE}.{name}", _t(spark, tables_dir, name), replace=True)
    return table_row_counts(spark, [f"{DATABASE}.{n}" for n in names])


TABLES_LOADED_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in sorted(SCHEMAS)
)


def order_lines_appended(spark, tables_dir):
    """Append the order lines in two batches, the second with its columns reversed, and read back."""
    lines = _t(spark, tables_dir, "order_lines")
    table = create_table(spark, DATABASE, "order_lines_appended", SCHEMAS["order_lines"])
    first = F.coalesce(F.pmod(F.xxhash64("row_id"), F.lit(2)) == 0, F.lit(True))
    append_rows(spark, table, lines.filter(first), replace=True)
    append_rows(spark, table, lines.filter(~first).select(*reversed(lines.columns)))
    return spark.table(table)


ORDER_LINES_APPENDED_SQL = "SELECT * FROM order_lines"


def admissions_keyed(spark, tables_dir):
    """Admissions numbered 1, 2, ... by admission date, then id and the other columns."""
    adm = _t(spark, tables_dir, "admissions")
    order = ["date_of_admission", "admission_id"] + [c for c in adm.columns if c not in
                                                     ("date_of_admission", "admission_id")]
    return assign_keys(adm, order, start=1, out="admission_key")


ADMISSIONS_KEYED_SQL = """
SELECT row_number() OVER (ORDER BY date_of_admission NULLS FIRST, admission_id NULLS FIRST, name NULLS FIRST,
  age NULLS FIRST, gender NULLS FIRST, blood_type NULLS FIRST, medical_condition NULLS FIRST, doctor NULLS FIRST,
  hospital NULLS FIRST, insurance_provider NULLS FIRST, billing_amount NULLS FIRST, room_number NULLS FIRST,
  admission_type NULLS FIRST, discharge_date NULLS FIRST, medication NULLS FIRST, test_results NULLS FIRST)
  AS admission_key, *
FROM admissions
"""


def admissions_described(spark, tables_dir):
    """Column name, type, nullability and nulls of the admissions file as it was delivered."""
    return describe_table(spark.read.parquet(f"{tables_dir.rstrip('/')}/admissions.parquet"))


def order_line_bad_dates(spark, tables_dir):
    """Order lines whose order or ship date is missing or not a day-first date."""
    lines = _t(spark, tables_dir, "order_lines")
    missing = F.col("order_date").isNull() | F.col("ship_date").isNull()
    bad = lines.filter(missing).unionByName(
        unparseable_dates(lines.filter(~missing), "order_date")
    ).unionByName(unparseable_dates(lines.filter(~missing & parse_date("order_date").isNotNull()), "ship_date"))
    return bad.select("row_id", "order_id", "order_date", "ship_date")


ORDER_LINE_BAD_DATES_SQL = r"""
WITH p AS (
  SELECT row_id, order_id, order_date, ship_date,
    CASE WHEN regexp_matches(trim(order_date), '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN try_strptime(trim(order_date), '%d/%m/%Y') END AS od,
    CASE WHEN regexp_matches(trim(ship_date), '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN try_strptime(trim(ship_date), '%d/%m/%Y') END AS sd
  FROM order_lines
)
SELECT row_id, order_id, order_date, ship_date FROM p WHERE od IS NULL OR sd IS NULL
"""


def admission_key_violations(spark, tables_dir):
    """Admissions whose id is null or shared with another row."""
    adm = _t(spark, tables_dir, "admissions")
    return primary_key_violations(adm, ["admission_id"])


ADMISSION_KEY_VIOLATIONS_SQL = """
SELECT * FROM admissions WHERE admission_id IS NULL
   OR admission_id IN (SELECT admission_id FROM admissions GROUP BY 1 HAVING count(*) > 1)
"""


def enrollment_member_orphans(spark, tables_dir):
    """Enrollments naming a member that does not exist (a missing member id is allowed)."""
    return foreign_key_violations(_t(spark, tables_dir, "enrollments"), _t(spark, tables_dir, "members"),
                                  "member_id")


ENROLLMENT_MEMBER_ORPHANS_SQL = """
SELECT e.* FROM enrollments e
WHERE e.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = e.member_id)
"""

# Column rules of the members table: (column, longest allowed text or None).
MEMBER_RULES = (("first_name", 50), ("last_name", 50), ("gender", 10), ("dob", None), ("registered_on", None))


def member_column_violations(spark, tables_dir):
    """Per column of the members table: rows that are null or longer than the column allows."""
    members = _t(spark, tables_dir, "members")
    counts = members.agg(*[column_rule_violations(members, c, n).alias(c) for c, n in MEMBER_RULES])
    stacked = F.stack(
        F.lit(len(MEMBER_RULES)), *[x for c, n in MEMBER_RULES for x in (F.lit(c), F.col(c))]
    ).alias("column_name", "violations")
    return counts.select(stacked)


MEMBER_COLUMN_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR length({c}) > {n}" if n is not None else "") + ") AS violations FROM members"
    for c, n in MEMBER_RULES
)


# --------------------------------------------------------------------------- column helpers

def purchase_age_bands(spark, tables_dir):
    """Each purchase with its customer's age band (right-closed bins)."""
    p = _t(spark, tables_dir, "purchases")
    return p.select("txn_id", "age", bin_column("age", AGE_EDGES, AGE_LABELS).alias("age_band"))


PURCHASE_AGE_BANDS_SQL = "SELECT txn_id, age, CASE " + " ".join(
    f"WHEN age > {lo} AND age <= {hi} THEN '{label}'"
    for lo, hi, label in zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_LABELS)
) + " END AS age_band FROM purchases"


def order_dates_parsed(spark, tables_dir):
    """Order lines with their day-first order and ship dates parsed (null when they do not parse)."""
    lines = _t(spark, tables_dir, "order_lines")
    return lines.select(
        "row_id", "order_date", "ship_date",
        parse_date("order_date").alias("order_day"), parse_date("ship_date").alias("ship_day"),
    )


ORDER_DATES_PARSED_SQL = r"""
SELECT row_id, order_date, ship_date,
  CASE WHEN regexp_matches(trim(order_date), '^\d{1,2}/\d{1,2}/\d{4}$')
       THEN CAST(try_strptime(trim(order_date), '%d/%m/%Y') AS DATE) END AS order_day,
  CASE WHEN regexp_matches(trim(ship_date), '^\d{1,2}/\d{1,2}/\d{4}$')
       THEN CAST(try_strptime(trim(ship_date), '%d/%m/%Y') AS DATE) END AS ship_day
FROM order_lines
"""


# --------------------------------------------------------------------------- aggregates and windows

def currency_value_counts(spark, tables_dir):
    """Ledger rows per currency, most frequent first."""
    return value_counts(_t(spark, tables_dir, "ledger"), "currency")


CURRENCY_VALUE_COUNTS_SQL = "SELECT currency, count(*) AS rows FROM ledger WHERE currency IS NOT NULL GROUP BY 1"


def top_purchases_by_category(spark, tables_dir):
    """Purchases at or above the exact 95th percentile of the amount within their product category."""
    p = _t(spark, tables_dir, "purchases")
    return quantile_filter(p, "purchase_amount", 0.95, by=["product_category"]).select(
        "txn_id", "product_category", "purchase_amount", "threshold"
    )


TOP_PURCHASES_BY_CATEGORY_SQL = """
WITH t AS (SELECT product_category, quantile_cont(CAST(purchase_amount AS DOUBLE), 0.95) AS threshold
           FROM purchases WHERE purchase_amount IS NOT NULL GROUP BY 1)
SELECT p.txn_id, p.product_category, p.purchase_amount, t.threshold
FROM purchases p JOIN t ON p.product_category IS NOT DISTINCT FROM t.product_category
WHERE p.purchase_amount >= t.threshold
"""


def department_currency_shares(spark, tables_dir):
    """Ledger amount per department and currency, one row for each pair, with the department's total and the share."""
    ledger = _t(spark, tables_dir, "ledger")
    return pivot_shares(ledger, "department", "currency", "amount")


def category_sales_trends(spark, tables_dir):
    """Least-squares slope of each category's monthly sales over its months in order."""
    lines = _t(spark, tables_dir, "order_lines").withColumn("_day", parse_date("order_date"))
    monthly = lines.filter(F.col("_day").isNotNull() & F.col("category").isNotNull()).groupBy(
        "category", F.date_trunc("month", "_day").alias("month")
    ).agg(F.sum("sales").alias("sales"))
    return trend_slope(monthly, ["category"], "month", "sales")


CATEGORY_SALES_TRENDS_SQL = r"""
WITH d AS (
  SELECT category, sales, CASE WHEN regexp_matches(trim(order_date), '^\d{1,2}/\d{1,2}/\d{4}$')
    THEN CAST(try_strptime(trim(order_date), '%d/%m/%Y') AS DATE) END AS day
  FROM order_lines
), m AS (
  SELECT category, date_trunc('month', day) AS month, sum(sales) AS sales
  FROM d WHERE day IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), x AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY month) - 1 AS pos FROM m
)
SELECT category, CASE WHEN count(*) < 2 THEN 0.0 ELSE regr_slope(sales, pos) END AS slope,
  CAST(CASE WHEN count(*) < 2 THEN 0 ELSE sign(regr_slope(sales, pos)) END AS INTEGER) AS slope_sign
FROM x GROUP BY 1
"""


def billing_histogram(spark, tables_dir):
    """Twenty equal-width bins of the admission bills, empty bins included."""
    return histogram(_t(spark, tables_dir, "admissions"), "billing_amount", 20)


BILLING_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(billing_amount AS DOUBLE) AS x FROM admissions WHERE billing_amount IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, CASE WHEN min(x) = max(x) THEN 1 ELSE 20 END AS nb FROM v),
c AS (
  SELECT CASE WHEN nb = 1 THEN 0 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 20.0)) AS INTEGER)
      + CASE WHEN x >= lo + (floor((x - lo) / ((hi - lo) / 20.0)) + 1) * ((hi - lo) / 20.0) THEN 1
             WHEN x < lo + floor((x - lo) / ((hi - lo) / 20.0)) * ((hi - lo) / 20.0) THEN -1 ELSE 0 END, 19) END AS bin,
    count(*) AS rows
  FROM v, b GROUP BY 1
), g AS (SELECT CAST(range AS INTEGER) AS bin, lo, hi, nb FROM range(20), b WHERE range < nb)
SELECT g.bin,
  CASE WHEN nb = 1 THEN lo - 0.5 ELSE lo + g.bin * ((hi - lo) / 20.0) END AS lower,
  CASE WHEN nb = 1 THEN lo + 0.5 WHEN g.bin = 19 THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 20.0) END AS upper,
  CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM g LEFT JOIN c USING (bin)
"""


def income_density(spark, tables_dir):
    """Gaussian kernel density of the customers' annual income on a 200-point grid."""
    return gaussian_density(_t(spark, tables_dir, "purchases"), "annual_income", points=200)


INCOME_DENSITY_SQL = """
WITH v AS (SELECT CAST(annual_income AS DOUBLE) AS x FROM purchases WHERE annual_income IS NOT NULL),
s AS (SELECT count(*)::DOUBLE AS n, stddev_samp(x) * pow(count(*)::DOUBLE, -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT x, count(*)::DOUBLE AS c FROM v GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199.0 AS gx, n, h, lo, hi FROM range(200), s),
k AS (
  SELECT point, gx, n, h, lo, hi, sum(c * exp(-0.5 * ((gx - x) / h) * ((gx - x) / h)) / 2.5066282746310002) AS k
  FROM g, c GROUP BY ALL
)
SELECT point, gx AS annual_income, k / (n * h) AS density,
  k / (n * h) * n * CASE WHEN hi = lo THEN 1.0 ELSE (hi - lo) / 20 END AS count_scale
FROM k
"""


def ledger_amount_zscores(spark, tables_dir):
    """Each ledger row's amount as a z-score within its category (sample deviation); rows without a category are left out."""
    ledger = _t(spark, tables_dir, "ledger")
    return with_group_zscore(ledger, "amount", by=["category"], ddof=1).select("txn_id", "category", "amount", "z")


LEDGER_AMOUNT_ZSCORES_SQL = """
WITH s AS (SELECT category, avg(CAST(amount AS DOUBLE)) AS m, coalesce(stddev_samp(CAST(amount AS DOUBLE)), 0) AS sd
           FROM ledger GROUP BY 1)
SELECT txn_id, l.category, amount, (CAST(amount AS DOUBLE) - m) / (sd + 1e-9) AS z
FROM ledger l JOIN s ON l.category = s.category
"""


def region_month_sales_excess(spark, tables_dir):
    """Monthly sales per region against 1.25 times the region's average month."""
    lines = _t(spark, tables_dir, "order_lines").withColumn("_day", parse_date("order_date"))
    monthly = lines.filter(F.col("_day").isNotNull()).groupBy(
        "region", F.date_trunc("month", "_day").cast("date").alias("month")
    ).agg(F.sum("sales").alias("sales"))
    return baseline_excess(monthly, ["region"], "sales", 1.25)


REGION_MONTH_SALES_EXCESS_SQL = r"""
WITH d AS (
  SELECT region, sales, CASE WHEN regexp_matches(trim(order_date), '^\d{1,2}/\d{1,2}/\d{4}$')
    THEN CAST(try_strptime(trim(order_date), '%d/%m/%Y') AS DATE) END AS day
  FROM order_lines
), m AS (
  SELECT region, CAST(date_trunc('month', day) AS DATE) AS month, sum(sales) AS sales
  FROM d WHERE day IS NOT NULL GROUP BY 1, 2
), b AS (SELECT region, avg(CAST(sales AS DOUBLE)) * 1.25 AS baseline FROM m GROUP BY 1)
SELECT m.region, month, sales, baseline, coalesce(CAST(sales AS DOUBLE) > baseline, false) AS exceeds
FROM m JOIN b ON m.region IS NOT DISTINCT FROM b.region
"""


def insurer_billing_share(spark, tables_dir):
    """Billing per insurer and its share of all billing."""
    adm = _t(spark, tables_dir, "admissions")
    per = adm.groupBy("insurance_provider").agg(F.sum("billing_amount").alias("billing"))
    return share_of_total(per, "billing", "share")


INSURER_BILLING_SHARE_SQL = """
WITH p AS (SELECT insurance_provider, sum(billing_amount) AS billing FROM admissions GROUP BY 1)
SELECT *, CASE WHEN sum(billing) OVER () <> 0 THEN billing / sum(billing) OVER () END AS share FROM p
"""


def top_city_purchases(spark, tables_dir):
    """Every purchase made in the three cities with the most revenue."""
    p = _t(spark, tables_dir, "purchases")
    return keep_top_groups(p, "city", F.sum("purchase_amount"), 3).select(*p.columns)


TOP_CITY_PURCHASES_SQL = """
SELECT * FROM purchases WHERE city IN (
  SELECT city FROM purchases WHERE city IS NOT NULL GROUP BY 1
  ORDER BY sum(purchase_amount) DESC NULLS LAST, city LIMIT 3)
"""


# --------------------------------------------------------------------------- model steps

def order_lines_coded(spark, tables_dir):
    """Ship mode, segment and region of each order line as 0-based codes in sorted label order."""
    lines = _t(spark, tables_dir, "order_lines").select("row_id", "ship_mode", "segment", "region")
    for c in ("ship_mode", "segment", "region"):
        lines = label_codes(lines, c)
    return lines.select("row_id", "ship_mode_code", "segment_code", "region_code")


ORDER_LINES_CODED_SQL = """
SELECT row_id,
  CAST(CASE WHEN ship_mode IS NOT NULL THEN dense_rank() OVER (PARTITION BY ship_mode IS NULL ORDER BY ship_mode) - 1 END AS INTEGER)
    AS ship_mode_code,
  CAST(CASE WHEN segment IS NOT NULL THEN dense_rank() OVER (PARTITION BY segment IS NULL ORDER BY segment) - 1 END AS INTEGER)
    AS segment_code,
  CAST(CASE WHEN region IS NOT NULL THEN dense_rank() OVER (PARTITION BY region IS NULL ORDER BY region) - 1 END AS INTEGER)
    AS region_code
FROM order_lines
"""


def purchases_standardized(spark, tables_dir):
    """Age, income and spending score of each purchase centred and scaled by the population deviation."""
    p = _t(spark, tables_dir, "purchases").select("txn_id", *CUSTOMER_FEATURES)
    return standardize(p, CUSTOMER_FEATURES, suffix="_z").select(
        "txn_id", *[f"{c}_z" for c in CUSTOMER_FEATURES]
    )


PURCHASES_STANDARDIZED_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}" for c in CUSTOMER_FEATURES
) + " FROM purchases)\nSELECT txn_id, " + ", ".join(
    f"CASE WHEN s_{c} > 0 THEN (CAST({c} AS DOUBLE) - m_{c}) / s_{c} ELSE 0.0 END AS {c}_z" for c in CUSTOMER_FEATURES
) + " FROM purchases, s"


def order_lines_split(spark, tables_dir):
    """Each order line's place in a seeded 80/20 train/test split, decided by a hash of its row id."""
    lines = _t(spark, tables_dir, "order_lines").select("row_id")
    return with_split(lines, ["row_id"], TEST_FRACTION, SPLIT_SEED)


def _line_frame(spark, tables_dir) -> DataFrame:
    lines = _t(spark, tables_dir, "order_lines")
    usable = lines
    for c in LINE_FEATURES + ["profit"]:
        usable = usable.filter(F.col(c).isNotNull())
    return with_split(usable.select("row_id", *LINE_FEATURES, "profit"), ["row_id"], TEST_FRACTION, SPLIT_SEED)


def _coefficients(spark, beta) -> DataFrame:
    terms = ["intercept"] + LINE_FEATURES
    return spark.createDataFrame([(t, float(b)) for t, b in zip(terms, beta)], "term string, coefficient double")


def profit_coefficients(spark, tables_dir):
    """Least-squares coefficients of profit on sales, quantity and discount over the training rows."""
    train = _line_frame(spark, tables_dir).filter(~F.col("is_test"))
    return _coefficients(spark, fit_least_squares(train, LINE_FEATURES, "profit"))


def profit_ridge_coefficients(spark, tables_dir, ridge: float = 1.0):
    """Ridge coefficients (penalty ``ridge`` on the slopes) of profit on sales, quantity and discount."""
    train = _line_frame(spark, tables_dir).filter(~F.col("is_test"))
    return _coefficients(spark, fit_least_squares(train, LINE_FEATURES, "profit", ridge=ridge))


def profit_fit_metrics(spark, tables_dir):
    """Held-out rows, mean squared error and R squared of the least-squares profit fit."""
    split = _line_frame(spark, tables_dir)
    beta = fit_least_squares(split.filter(~F.col("is_test")), LINE_FEATURES, "profit")
    test = split.filter(F.col("is_test")).withColumn("prediction", linear_prediction(beta, LINE_FEATURES))
    return regression_metrics(test, "profit")


def _spender_frame(spark, tables_dir) -> DataFrame:
    p = _t(spark, tables_dir, "purchases")
    usable = p.filter(F.col("age").isNotNull() & F.col("annual_income").isNotNull()
                      & F.col("spending_score").isNotNull())
    labelled = usable.select("txn_id", "age", "annual_income", "spending_score",
                             flag(F.col("spending_score") > 50).alias("label"))
    scaled = standardize(labelled, ["age", "annual_income"], suffix="_z")
    return with_split(scaled, ["txn_id"], TEST_FRACTION, SPLIT_SEED)


SPENDER_FEATURES = ["age_z", "annual_income_z"]


def high_spender_scores(spark, tables_dir):
    """Held-out purchases scored by a logistic model of a spending score above 50 from age and income."""
    split = _spender_frame(spark, tables_dir)
    model = fit_logistic(split.filter(~F.col("is_test")), SPENDER_FEATURES, "label")
    scored = predict(model, split.filter(F.col("is_test")), SPENDER_FEATURES)
    return scored.select("txn_id", "label", "prediction")


def high_spender_confusion(spark, tables_dir):
    """Confusion counts (actual, predicted, count) of the high-spender model on held-out purchases."""
    return confusion_counts(high_spender_scores(spark, tables_dir), "label", [0, 1])


def high_spender_accuracy(spark, tables_dir):
    """Held-out accuracy of the high-spender model: one row of rows, correct and accuracy."""
    conf = high_spender_confusion(spark, tables_dir)
    return conf.agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count"))).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def high_spender_report(spark, tables_dir):
    """Precision, recall, f1 and support of the high-spender model on held-out purchases, per class and overall."""
    return classification_report(high_spender_confusion(spark, tables_dir))


def loss_line_scores(spark, tables_dir):
    """Held-out order lines scored by a random forest of whether the line loses money."""
    split = _line_frame(spark, tables_dir).withColumn("label", flag(F.col("profit") < 0))
    model = fit_forest(split.filter(~F.col("is_test")), LINE_FEATURES, "label")
    scored = predict(model, split.filter(F.col("is_test")), LINE_FEATURES)
    return scored.select("row_id", "label", "prediction")


def customer_segments(spark, tables_dir, k: int = 5):
    """Purchases clustered by k-means on standardized income and spending score."""
    p = _t(spark, tables_dir, "purchases").filter(
        F.col("annual_income").isNotNull() & F.col("spending_score").isNotNull()
    ).select("txn_id", "annual_income", "spending_score")
    scaled = standardize(p, ["annual_income", "spending_score"], suffix="_z")
    return kmeans_labels(scaled, ["annual_income_z", "spending_score_z"], k=k).select(
        "txn_id", "annual_income", "spending_score", "cluster"
    )


def purchase_components(spark, tables_dir):
    """Each purchase's first two principal components of standardized age, income and spending score."""
    p = _t(spark, tables_dir, "purchases")
    usable = p.filter(F.col("age").isNotNull() & F.col("annual_income").isNotNull()
                      & F.col("spending_score").isNotNull()).select("txn_id", *CUSTOMER_FEATURES)
    scaled = standardize(usable, CUSTOMER_FEATURES)
    axes = principal_axes(scaled, CUSTOMER_FEATURES, k=2)
    return project(scaled, CUSTOMER_FEATURES, np.asarray(axes), ["pc1", "pc2"]).select("txn_id", "pc1", "pc2")

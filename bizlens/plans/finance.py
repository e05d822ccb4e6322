"""Finance analyses over a transaction ledger.

Every report reads the ledger through :func:`prepare_ledger`, which validates
it and adds the period labels, credit/debit flags and the signed amount.
Conventions shared by all reports: repeated rows count as often as they occur,
rows whose grouping key is null are dropped, a sum over no rows is 0, and
currencies are never converted.

Each ``*_SQL`` constant states the same report in DuckDB SQL over a view
named ``ledger``; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start, year_month, year_quarter
from bizlens.functions.text import label_key
from bizlens.operators.forecast import backtest_series, forecast_series
from bizlens.operators.quantiles import approx_quantile, exact_quantile
from bizlens.operators.quality import require_columns
from bizlens.operators.stats import mean_of, trend_slope
from bizlens.sources.files import write_reports
from bizlens.sources.tables import read_table
from bizlens.session import REPORT_PARALLELISM, work_dir

REQUIRED_COLUMNS = (
    "txn_id", "txn_date", "account_name", "department", "txn_type",
    "category", "amount", "currency", "approved_by",
)
# Categories counted as non-operational spending.
NON_OPERATIONAL = ("Maintenance", "Travel", "Ad-hoc Expenses")
MONEY = "decimal(28,2)"


def _zero_sum(col, cond=None):
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c if cond is None else F.when(cond, c)), F.lit(0)).cast(MONEY)


# --------------------------------------------------------------------------- preparation

def prepare_ledger(ledger: DataFrame, check_dates: bool = True) -> DataFrame:
    """Validate the ledger and add ``year_month``, ``quarter``, flags and ``signed_amount``.

    Raises when a required column is missing (names sorted) or, with
    ``check_dates``, when any ``txn_date`` is null (citing up to five rows).
    ``is_credit``/``is_debit`` test the stripped, lower-cased type and are
    false, never null, for a null type; every non-credit row is negated.
    """
    require_columns(ledger, REQUIRED_COLUMNS)
    if check_dates:
        bad = ledger.filter(F.col("txn_date").isNull()).limit(5).collect()
        if bad:
            raise ValueError(f"ledger has rows without txn_date, e.g. {[r.asDict() for r in bad]}")
    kind = label_key("txn_type")
    is_credit = F.coalesce(kind == "credit", F.lit(False))
    is_debit = F.coalesce(kind == "debit", F.lit(False))
    return ledger.withColumns(
        {
            "year_month": year_month("txn_date"),
            "quarter": year_quarter("txn_date"),
            "is_credit": is_credit,
            "is_debit": is_debit,
            "signed_amount": F.when(is_credit, F.col("amount")).otherwise(-F.col("amount")),
        }
    )


LEDGER_PREPARED_SQL = r"""
WITH ledger_typed AS (
  SELECT *, lower(regexp_replace(txn_type, '^\s+|\s+$', '', 'g')) AS _kind FROM ledger
), fin AS (
  SELECT * EXCLUDE (_kind),
    strftime(txn_date, '%Y-%m') AS year_month,
    CAST(year(txn_date) AS VARCHAR) || 'Q' || CAST(quarter(txn_date) AS VARCHAR) AS quarter,
    coalesce(_kind = 'credit', false) AS is_credit,
    coalesce(_kind = 'debit', false) AS is_debit,
    CASE WHEN coalesce(_kind = 'credit', false) THEN amount ELSE -amount END AS signed_amount
  FROM ledger_typed
)
"""

PREPARE_LEDGER_SQL = LEDGER_PREPARED_SQL + "SELECT * FROM fin"


# --------------------------------------------------------------------------- cash flow

def monthly_trends(fin: DataFrame) -> DataFrame:
    """Per month and department: income (credits), spending (debits), net cash flow."""
    return (
        fin.filter(F.col("department").isNotNull())
        .groupBy("year_month", "department")
        .agg(
            _zero_sum("amount", F.col("is_credit")).alias("income"),
            _zero_sum("amount", F.col("is_debit")).alias("spending"),
            _zero_sum("signed_amount").alias("net_cash_flow"),
        )
        .orderBy("year_month", "department")
    )


MONTHLY_TRENDS_SQL = LEDGER_PREPARED_SQL + """
SELECT year_month, department,
  CAST(coalesce(sum(CASE WHEN is_credit THEN amount END), 0) AS DECIMAL(28,2)) AS income,
  CAST(coalesce(sum(CASE WHEN is_debit THEN amount END), 0) AS DECIMAL(28,2)) AS spending,
  CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,2)) AS net_cash_flow
FROM fin WHERE department IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


# --------------------------------------------------------------------------- budget

def budget_baseline(fin: DataFrame, multiplier: float = 1.10) -> DataFrame:
    """Monthly debit per department and category against ``multiplier`` x its mean month.

    The mean runs over the pair's months with debits. ``overshoot`` is decided
    exactly: ``monthly_debit * months > multiplier * total``.
    """
    m = F.lit(Decimal(str(multiplier)))
    monthly = (
        fin.filter(F.col("is_debit") & F.col("department").isNotNull() & F.col("category").isNotNull())
        .groupBy("department", "category", "year_month")
        .agg(F.sum("amount").cast(MONEY).alias("monthly_debit"))
    )
    pair = monthly.groupBy("department", "category").agg(
        F.count("*").alias("_months"), F.sum("monthly_debit").alias("_total")
    )
    baseline = F.lit(float(multiplier)) * (F.col("_total").cast("double") / F.col("_months").cast("double"))
    over = F.col("monthly_debit") * F.col("_months").cast("decimal(20,0)") > m * F.col("_total")
    return (
        monthly.join(pair, ["department", "category"])
        .select(
            "department", "category", "year_month", "monthly_debit",
            baseline.alias("budget_baseline"), over.alias("overshoot"),
        )
        .orderBy("department", "category", "year_month")
    )


_BUDGET_CTE = LEDGER_PREPARED_SQL + """
, monthly AS (
  SELECT department, category, year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS monthly_debit
  FROM fin WHERE is_debit AND department IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2, 3
), pair AS (
  SELECT department, category, count(*) AS months, sum(monthly_debit) AS total FROM monthly GROUP BY 1, 2
), baseline AS (
  SELECT m.department, m.category, m.year_month, m.monthly_debit,
    1.1 * (CAST(p.total AS DOUBLE) / CAST(p.months AS DOUBLE)) AS budget_baseline,
    m.monthly_debit * p.months > 1.10 * p.total AS overshoot
  FROM monthly m JOIN pair p USING (department, category)
)
"""
BUDGET_BASELINE_SQL = _BUDGET_CTE + "SELECT * FROM baseline ORDER BY 1, 2, 3"


def budget_overshoots(fin: DataFrame, multiplier: float = 1.10) -> DataFrame:
    """The rows of :func:`budget_baseline` that overshoot."""
    return budget_baseline(fin, multiplier).filter(F.col("overshoot")).orderBy(
        "department", "category", "year_month"
    )


BUDGET_OVERSHOOTS_SQL = _BUDGET_CTE + "SELECT * FROM baseline WHERE overshoot ORDER BY 1, 2, 3"


def overshoot_rate(fin: DataFrame, multiplier: float = 1.10) -> DataFrame:
    """Share of each department and category's active months that overshoot the baseline."""
    return (
        budget_baseline(fin, multiplier)
        .groupBy("department", "category")
        .agg(
            F.count("*").alias("active_months"),
            F.count(F.when(F.col("overshoot"), 1)).alias("overshoot_months"),
        )
        .withColumn("overshoot_rate", F.col("overshoot_months") / F.col("active_months"))
        .orderBy("department", "category")
    )


OVERSHOOT_RATE_SQL = _BUDGET_CTE + """
SELECT department, category, count(*) AS active_months,
  count(*) FILTER (WHERE overshoot) AS overshoot_months,
  CAST(count(*) FILTER (WHERE overshoot) AS DOUBLE) / count(*) AS overshoot_rate
FROM baseline GROUP BY 1, 2 ORDER BY 1, 2
"""


# --------------------------------------------------------------------------- expenditure

def avg_monthly_expenditure(fin: DataFrame) -> DataFrame:
    """Per account: mean of its monthly debit totals over months with debits."""
    monthly = (
        fin.filter(F.col("is_debit") & F.col("account_name").isNotNull())
        .groupBy("year_month", "account_name")
        .agg(F.sum("amount").alias("_debit"))
    )
    return (
        monthly.groupBy("account_name")
        .agg(mean_of("_debit").alias("avg_monthly_expenditure"))
        .orderBy(F.col("avg_monthly_expenditure").desc(), "account_name")
    )


AVG_MONTHLY_EXPENDITURE_SQL = LEDGER_PREPARED_SQL + """
, monthly AS (
  SELECT year_month, account_name, sum(amount) AS debit FROM fin
  WHERE is_debit AND account_name IS NOT NULL GROUP BY 1, 2
)
SELECT account_name, CAST(sum(debit) AS DOUBLE) / CAST(count(debit) AS DOUBLE) AS avg_monthly_expenditure
FROM monthly GROUP BY 1 ORDER BY 2 DESC, 1
"""


# --------------------------------------------------------------------------- net cash flow

def net_by(fin: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of ``signed_amount`` per group of ``keys`` (null keys dropped)."""
    base = fin
    for k in keys:
        base = base.filter(F.col(k).isNotNull())
    return base.groupBy(*keys).agg(_zero_sum("signed_amount").alias("net_cash_flow")).orderBy(*keys)


def net_by_month(fin: DataFrame) -> DataFrame:
    return net_by(fin, ["year_month"])


def net_by_quarter(fin: DataFrame) -> DataFrame:
    return net_by(fin, ["quarter"])


def net_by_department(fin: DataFrame) -> DataFrame:
    return net_by(fin, ["year_month", "department"])


def net_by_account(fin: DataFrame) -> DataFrame:
    return net_by(fin, ["year_month", "account_name"])


def _net_sql(keys: str, not_null: str) -> str:
    return LEDGER_PREPARED_SQL + f"""
SELECT {keys}, CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,2)) AS net_cash_flow
FROM fin WHERE {not_null} GROUP BY {keys} ORDER BY {keys}
"""


NET_BY_MONTH_SQL = _net_sql("year_month", "year_month IS NOT NULL")
NET_BY_QUARTER_SQL = _net_sql("quarter", "quarter IS NOT NULL")
NET_BY_DEPARTMENT_SQL = _net_sql("year_month, department", "department IS NOT NULL")
NET_BY_ACCOUNT_SQL = _net_sql("year_month, account_name", "account_name IS NOT NULL")


# --------------------------------------------------------------------------- categories

def _side_by_category(fin: DataFrame, flag: str, out: str) -> DataFrame:
    return (
        fin.filter(F.col(flag) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("amount").cast(MONEY).alias(out))
        .orderBy(F.col(out).desc(), "category")
    )


def inflow_categories(fin: DataFrame) -> DataFrame:
    """Credit total per category, largest first."""
    return _side_by_category(fin, "is_credit", "total_credit")


def outflow_categories(fin: DataFrame) -> DataFrame:
    """Debit total per category, largest first."""
    return _side_by_category(fin, "is_debit", "total_debit")


def spend_by_category(fin: DataFrame) -> DataFrame:
    """Debit spending per category; the breakdown behind the non-operational share."""
    return outflow_categories(fin)


def _side_sql(flag: str, out: str) -> str:
    return LEDGER_PREPARED_SQL + f"""
SELECT category, CAST(sum(amount) AS DECIMAL(28,2)) AS {out} FROM fin
WHERE {flag} AND category IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""


INFLOW_CATEGORIES_SQL = _side_sql("is_credit", "total_credit")
OUTFLOW_CATEGORIES_SQL = _side_sql("is_debit", "total_debit")
SPEND_BY_CATEGORY_SQL = OUTFLOW_CATEGORIES_SQL


# --------------------------------------------------------------------------- liquidity risk

_LEDGER_COLUMNS = (
    "txn_id", "txn_date", "account_name", "department", "txn_type", "category",
    "amount", "currency", "approved_by", "posted_at",
)


def _sided(fin: DataFrame) -> DataFrame:
    side = F.when(F.col("is_credit"), F.lit("LargeDeposit")).otherwise(F.lit("LargeWithdrawal"))
    return fin.filter(F.col("is_credit") | F.col("is_debit")).withColumn("large_type", side)


def large_transactions(fin: DataFrame, q: float = 0.99) -> DataFrame:
    """Credits and debits at or above their own side's exact ``q``-quantile amount.

    The two thresholds (one row per side) are broadcast back to the rows.
    """
    sided = _sided(fin)
    thresholds = exact_quantile(sided, "amount", q, by=["large_type"])
    return (
        sided.join(F.broadcast(thresholds), "large_type")
        .filter(F.col("amount") >= F.col("threshold"))
        .select(*_LEDGER_COLUMNS, "large_type")
        .orderBy(F.col("txn_date"), F.col("amount").desc(), "txn_id")
    )


LARGE_TRANSACTIONS_SQL = LEDGER_PREPARED_SQL + """
, sided AS (
  SELECT *, CASE WHEN is_credit THEN 'LargeDeposit' ELSE 'LargeWithdrawal' END AS large_type
  FROM fin WHERE is_credit OR is_debit
), thr AS (
  SELECT large_type, quantile_cont(CAST(amount AS DOUBLE), 0.99) AS threshold FROM sided GROUP BY 1
)
SELECT txn_id, txn_date, account_name, department, txn_type, category, amount, currency,
  approved_by, posted_at, s.large_type
FROM sided s JOIN thr USING (large_type) WHERE CAST(amount AS DOUBLE) >= threshold
ORDER BY txn_date, amount DESC
"""


def large_transactions_approx(fin: DataFrame, q: float = 0.99, rank_error: float = 0.001) -> DataFrame:
    """As :func:`large_transactions` with each side's threshold from a one-pass sketch.

    The threshold's rank lies within ``rank_error * n`` of ``q * n``.
    """
    sided = _sided(fin)
    accuracy = max(int(round(10.0 / rank_error)), 100)
    thresholds = approx_quantile(sided, "amount", q, by=["large_type"], accuracy=accuracy)
    return (
        sided.join(F.broadcast(thresholds), "large_type")
        .filter(F.col("amount") >= F.col("threshold"))
        .select("txn_id", "txn_date", "amount", "large_type", F.col("threshold").cast("decimal(18,2)"))
        .orderBy(F.col("txn_date"), F.col("amount").desc(), "txn_id")
    )


# --------------------------------------------------------------------------- category trends

def monthly_category_expense(fin: DataFrame) -> DataFrame:
    """Debit total per category and month with debits."""
    return (
        fin.filter(F.col("is_debit") & F.col("category").isNotNull())
        .groupBy("category", "year_month")
        .agg(F.sum("amount").cast(MONEY).alias("total_debit"))
        .orderBy("category", "year_month")
    )


MONTHLY_CATEGORY_EXPENSE_SQL = LEDGER_PREPARED_SQL + """
SELECT category, year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_debit FROM fin
WHERE is_debit AND category IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


def category_trends(fin: DataFrame) -> DataFrame:
    """Least-squares slope of each category's monthly debits on month position, with direction."""
    slopes = trend_slope(monthly_category_expense(fin), ["category"], "year_month", "total_debit")
    trend = (
        F.when(F.col("slope_sign") > 0, "Upward").when(F.col("slope_sign") < 0, "Downward").otherwise("Flat")
    )
    return slopes.select(
        "category", F.col("slope").alias("monthly_trend_slope"), trend.alias("trend")
    ).orderBy(F.col("monthly_trend_slope").desc(), "category")


CATEGORY_TRENDS_SQL = LEDGER_PREPARED_SQL + """
, m AS (
  SELECT category, year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS y FROM fin
  WHERE is_debit AND category IS NOT NULL GROUP BY 1, 2
), x AS (
  SELECT category, y, CAST(row_number() OVER (PARTITION BY category ORDER BY year_month) - 1 AS DECIMAL(20,0)) AS x FROM m
), s AS (
  SELECT category, CAST(count(*) AS DECIMAL(20,0)) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy, sum(x * y) AS sxy
  FROM x GROUP BY 1
)
SELECT category,
  CASE WHEN n < 2 THEN 0.0 ELSE CAST(n * sxy - sx * sy AS DOUBLE) / CAST(n * sxx - sx * sx AS DOUBLE) END AS monthly_trend_slope,
  CASE WHEN n < 2 OR n * sxy - sx * sy = 0 THEN 'Flat' WHEN n * sxy - sx * sy > 0 THEN 'Upward' ELSE 'Downward' END AS trend
FROM s ORDER BY 2 DESC, 1
"""


def top_category_series(fin: DataFrame, k: int = 6) -> DataFrame:
    """Monthly debit series of the ``k`` categories with the largest total debit."""
    monthly = monthly_category_expense(fin)
    top = (
        monthly.groupBy("category").agg(F.sum("total_debit").alias("_t"))
        .orderBy(F.col("_t").desc(), "category").limit(k).select("category")
    )
    return monthly.join(F.broadcast(top), "category", "left_semi").orderBy("category", "year_month")


TOP_CATEGORY_SERIES_SQL = LEDGER_PREPARED_SQL + """
, m AS (
  SELECT category, year_month, CAST(sum(amount) AS DECIMAL(28,2)) AS total_debit FROM fin
  WHERE is_debit AND category IS NOT NULL GROUP BY 1, 2
), top AS (
  SELECT category FROM m GROUP BY 1 ORDER BY sum(total_debit) DESC, category LIMIT 6
)
SELECT * FROM m WHERE category IN (SELECT category FROM top) ORDER BY 1, 2
"""


# --------------------------------------------------------------------------- approvers

def top_approvers(fin: DataFrame) -> DataFrame:
    """Per approver: approvals, total, debit and credit amounts; busiest first."""
    return (
        fin.filter(F.col("approved_by").isNotNull())
        .groupBy("approved_by")
        .agg(
            F.count("txn_id").alias("approval_count"),
            _zero_sum("amount").alias("total_amount"),
            _zero_sum("amount", F.col("is_debit")).alias("debit_amount"),
            _zero_sum("amount", F.col("is_credit")).alias("credit_amount"),
        )
        .orderBy(F.col("approval_count").desc(), F.col("total_amount").desc(), "approved_by")
    )


TOP_APPROVERS_SQL = LEDGER_PREPARED_SQL + """
SELECT approved_by, count(txn_id) AS approval_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
  CAST(coalesce(sum(CASE WHEN is_debit THEN amount END), 0) AS DECIMAL(28,2)) AS debit_amount,
  CAST(coalesce(sum(CASE WHEN is_credit THEN amount END), 0) AS DECIMAL(28,2)) AS credit_amount
FROM fin WHERE approved_by IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 3 DESC, 1
"""


def approver_concentration(fin: DataFrame) -> DataFrame:
    """Per department: the share of its debit approved by its busiest approver by value.

    A segregation-of-duties check: a department whose spending is signed off
    by one person is riskier. ``total_debit`` counts every debit row of the
    department, unapproved ones (``unapproved_debit``) included; the top
    approver is the one with the largest approved debit, ties by approver
    code. ``top_share_pct`` is null when the department has no debit amount.
    Aggregates (department x approver) first, so a hot department is
    combined on the map side; the ranking runs over those few rows.
    """
    debit = fin.filter(F.col("is_debit") & F.col("department").isNotNull())
    per = debit.groupBy("department", "approved_by").agg(F.sum("amount").alias("_d"))
    totals = per.groupBy("department").agg(
        _zero_sum("_d").alias("total_debit"),
        _zero_sum("_d", F.col("approved_by").isNull()).alias("unapproved_debit"),
        F.count("approved_by").alias("approvers"),
    )
    w = Window.partitionBy("department").orderBy(F.col("_d").desc(), F.col("approved_by").asc())
    top = (
        per.filter(F.col("approved_by").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("department", F.col("approved_by").alias("top_approver"),
                F.col("_d").cast(MONEY).alias("top_approver_debit"))
    )
    share = F.when(
        F.col("total_debit") != 0,
        F.round(F.lit(100.0) * F.col("top_approver_debit").cast("double") / F.col("total_debit").cast("double"), 4),
    )
    return (
        totals.join(top, "department", "left")
        .select("department", "total_debit", "top_approver", "top_approver_debit",
                share.alias("top_share_pct"), "approvers", "unapproved_debit")
        .orderBy(F.col("top_share_pct").desc_nulls_last(), "department")
    )


APPROVER_CONCENTRATION_SQL = LEDGER_PREPARED_SQL + """
, per AS (
  SELECT department, approved_by, sum(amount) AS d FROM fin
  WHERE is_debit AND department IS NOT NULL GROUP BY 1, 2
), totals AS (
  SELECT department, CAST(coalesce(sum(d), 0) AS DECIMAL(28,2)) AS total_debit,
    CAST(coalesce(sum(CASE WHEN approved_by IS NULL THEN d END), 0) AS DECIMAL(28,2)) AS unapproved_debit,
    count(approved_by) AS approvers
  FROM per GROUP BY 1
), top AS (
  SELECT department, approved_by AS top_approver, CAST(d AS DECIMAL(28,2)) AS top_approver_debit
  FROM (SELECT *, row_number() OVER (PARTITION BY department ORDER BY d DESC, approved_by) AS r
        FROM per WHERE approved_by IS NOT NULL) WHERE r = 1
)
SELECT t.department, total_debit, top_approver, top_approver_debit,
  CASE WHEN total_debit <> 0 THEN round(100.0 * CAST(top_approver_debit AS DOUBLE) / CAST(total_debit AS DOUBLE), 4) END
    AS top_share_pct,
  approvers, unapproved_debit
FROM totals t LEFT JOIN top USING (department)
"""


DUPLICATE_WINDOW_DAYS = 3


def duplicate_payments(fin: DataFrame, days: int = DUPLICATE_WINDOW_DAYS) -> DataFrame:
    """Debits that may pay the same thing twice: same account, currency and amount within ``days`` days.

    Each listed debit has ``matches`` other debits with the same account,
    currency and amount dated at most ``days`` days before or after it (the
    same day included). Copies of one transaction are one payment. Rows missing
    any of those or the date are left out. The counts come from a range window over one row
    per (account, currency, amount, date), not from pairing rows, so a
    recurring fixed payment with many rows stays linear.
    """
    keys = ["account_name", "currency", "amount"]
    debits = fin.filter(F.col("is_debit"))
    for c in keys + ["txn_date"]:
        debits = debits.filter(F.col(c).isNotNull())
    debits = debits.dropDuplicates(["txn_id"])
    per_day = debits.groupBy(*keys, F.unix_date("txn_date").alias("_day")).agg(F.count("*").alias("_n"))
    near = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-days, days)
    counted = per_day.select(*keys, "_day", F.sum("_n").over(near).alias("_near"))
    return (
        debits.withColumn("_day", F.unix_date("txn_date"))
        .join(counted, [*keys, "_day"])
        .filter(F.col("_near") > 1)
        .select("txn_id", "txn_date", "account_name", "department", "category", "amount", "currency",
                "approved_by", (F.col("_near") - 1).alias("matches"))
        .orderBy("account_name", "currency", "amount", "txn_date", "txn_id")
    )


DUPLICATE_PAYMENTS_SQL = LEDGER_PREPARED_SQL + """
, d AS (
  SELECT DISTINCT ON (txn_id) * FROM fin WHERE is_debit AND account_name IS NOT NULL AND currency IS NOT NULL
    AND amount IS NOT NULL AND txn_date IS NOT NULL
), m AS (
  SELECT a.txn_id, a.txn_date, a.account_name, a.department, a.category, a.amount, a.currency, a.approved_by,
    (SELECT count(*) FROM d b WHERE b.account_name = a.account_name AND b.currency = a.currency
       AND b.amount = a.amount AND abs(date_diff('day', a.txn_date, b.txn_date)) <= 3) - 1 AS matches
  FROM d a
)
SELECT * FROM m WHERE matches > 0
"""


# --------------------------------------------------------------------------- non-operational

def non_operational_share(fin: DataFrame, categories: Sequence[str] = NON_OPERATIONAL) -> DataFrame:
    """One row: total debit, the part in ``categories`` and its percentage (0 when no debit)."""
    debit = fin.filter(F.col("is_debit"))
    agg = debit.agg(
        _zero_sum("amount").alias("total_debit_spend"),
        _zero_sum("amount", F.col("category").isin(list(categories))).alias("non_operational_debit_spend"),
    )
    pct = F.when(
        F.col("total_debit_spend") > 0,
        F.lit(100.0) * (F.col("non_operational_debit_spend").cast("double") / F.col("total_debit_spend").cast("double")),
    ).otherwise(F.lit(0.0))
    return agg.withColumn("non_operational_spend_pct", pct)


NON_OPERATIONAL_SHARE_SQL = LEDGER_PREPARED_SQL + """
, a AS (
  SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_debit_spend,
    CAST(coalesce(sum(CASE WHEN category IN ('Maintenance', 'Travel', 'Ad-hoc Expenses') THEN amount END), 0) AS DECIMAL(28,2)) AS non_operational_debit_spend
  FROM fin WHERE is_debit
)
SELECT *, CASE WHEN total_debit_spend > 0 THEN 100.0 * (CAST(non_operational_debit_spend AS DOUBLE) / CAST(total_debit_spend AS DOUBLE)) ELSE 0.0 END AS non_operational_spend_pct
FROM a
"""


# --------------------------------------------------------------------------- departments

def department_activity(fin: DataFrame) -> DataFrame:
    """Per month and department: transactions and amount, each z-scored over all rows.

    z uses the population deviation over the output rows plus 1e-9; the two
    global statistics form a one-row aggregate broadcast back.
    """
    act = (
        fin.filter(F.col("department").isNotNull())
        .groupBy("year_month", "department")
        .agg(F.count("txn_id").alias("txn_count"), _zero_sum("amount").alias("total_amount"))
    )
    c = F.col("txn_count").cast("double")
    a = F.col("total_amount").cast("double")
    stats = act.agg(
        F.avg(c).alias("_mc"), F.stddev_pop(c).alias("_sc"), F.avg(a).alias("_ma"), F.stddev_pop(a).alias("_sa")
    )
    return (
        act.crossJoin(F.broadcast(stats))
        .select(
            "year_month", "department", "txn_count", "total_amount",
            ((c - F.col("_mc")) / (F.col("_sc") + F.lit(1e-9))).alias("txn_count_z"),
            ((a - F.col("_ma")) / (F.col("_sa") + F.lit(1e-9))).alias("total_amount_z"),
        )
        .orderBy("year_month", "department")
    )


_ACTIVITY_CTE = LEDGER_PREPARED_SQL + """
, act AS (
  SELECT year_month, department, count(txn_id) AS txn_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
  FROM fin WHERE department IS NOT NULL GROUP BY 1, 2
), st AS (
  SELECT avg(CAST(txn_count AS DOUBLE)) AS mc, stddev_pop(CAST(txn_count AS DOUBLE)) AS sc,
    avg(CAST(total_amount AS DOUBLE)) AS ma, stddev_pop(CAST(total_amount AS DOUBLE)) AS sa FROM act
), z AS (
  SELECT year_month, department, txn_count, total_amount,
    (CAST(txn_count AS DOUBLE) - mc) / (sc + 1e-9) AS txn_count_z,
    (CAST(total_amount AS DOUBLE) - ma) / (sa + 1e-9) AS total_amount_z
  FROM act, st
)
"""
DEPARTMENT_ACTIVITY_SQL = _ACTIVITY_CTE + "SELECT * FROM z ORDER BY 1, 2"


def department_anomalies(fin: DataFrame, z: float = 2.0) -> DataFrame:
    """Department-months whose count or amount z-score exceeds ``z`` in absolute value."""
    return (
        department_activity(fin)
        .filter((F.abs("txn_count_z") > z) | (F.abs("total_amount_z") > z))
        .orderBy("year_month", F.col("txn_count_z").desc(), F.col("total_amount_z").desc())
    )


DEPARTMENT_ANOMALIES_SQL = _ACTIVITY_CTE + """
SELECT * FROM z WHERE abs(txn_count_z) > 2.0 OR abs(total_amount_z) > 2.0 ORDER BY 1, 5 DESC, 6 DESC
"""


# --------------------------------------------------------------------------- abnormal rows

def abnormal_transactions(fin: DataFrame, z: float = 2.0) -> DataFrame:
    """Rows whose amount lies more than ``z`` sample deviations from their group mean.

    Groups are (category, raw txn_type). Group statistics are pre-aggregated and
    joined back (broadcast by the adaptive planner when small), so a hot group
    never lands whole in one task.
    """
    base = fin.filter(F.col("category").isNotNull() & F.col("txn_type").isNotNull())
    x = F.col("amount").cast("double")
    stats = base.groupBy("category", "txn_type").agg(
        F.avg(x).alias("_mean"), F.coalesce(F.stddev_samp(x), F.lit(0.0)).alias("_std")
    )
    scored = base.join(stats, ["category", "txn_type"]).withColumn(
        "z", (x - F.col("_mean")) / (F.col("_std") + F.lit(1e-9))
    )
    return (
        scored.filter(F.abs("z") > z)
        .select(
            "txn_id", "txn_date", "department", "account_name", "txn_type", "category",
            "amount", "currency", "approved_by", "z",
        )
        .orderBy(F.col("z").desc(), "txn_id")
    )


ABNORMAL_TRANSACTIONS_SQL = LEDGER_PREPARED_SQL + """
, b AS (SELECT * FROM fin WHERE category IS NOT NULL AND txn_type IS NOT NULL),
st AS (
  SELECT category, txn_type, avg(CAST(amount AS DOUBLE)) AS mean,
    coalesce(stddev_samp(CAST(amount AS DOUBLE)), 0.0) AS sd
  FROM b GROUP BY 1, 2
), sc AS (
  SELECT b.*, (CAST(amount AS DOUBLE) - mean) / (sd + 1e-9) AS z FROM b JOIN st USING (category, txn_type)
)
SELECT txn_id, txn_date, department, account_name, txn_type, category, amount, currency, approved_by, z
FROM sc WHERE abs(z) > 2.0 ORDER BY z DESC
"""


# --------------------------------------------------------------------------- forecast

def monthly_debit_series(fin: DataFrame) -> DataFrame:
    """Debit total per calendar month (first day), all departments and categories."""
    return (
        fin.filter(F.col("is_debit"))
        .groupBy(month_start("txn_date").alias("month"))
        .agg(F.sum("amount").cast(MONEY).alias("total_debit_spending"))
        .orderBy("month")
    )


MONTHLY_DEBIT_SERIES_SQL = LEDGER_PREPARED_SQL + """
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_debit_spending
FROM fin WHERE is_debit GROUP BY 1 ORDER BY 1
"""

FITTED = "ARIMA(1,1,1)"
SHORT = "Naive (last month carry-forward)"
FAILED = "Naive (ARIMA fit failed)"


def spend_forecast(fin: DataFrame, steps: int = 1, as_of: str | None = None) -> DataFrame:
    """Next month's total debit spending from the monthly debit series (exactly one row).

    ARIMA(1,1,1) without constant at six or more months, else the last month.
    With no debits the forecast is 0, anchored on the month of ``as_of``
    (default today).
    """
    series = monthly_debit_series(fin)
    fc = forecast_series(series, [], "month", "total_debit_spending", steps=steps,
                         fitted_label=FITTED, short_label=SHORT, failed_label=FAILED)
    found = fc.select(
        F.date_format("last_period", "yyyy-MM").alias("last_observed_month"),
        F.date_format(F.add_months("last_period", steps), "yyyy-MM").alias("forecast_month"),
        F.col("forecast").alias("forecast_debit_spending"),
        "method",
    )
    anchor = F.trunc(F.current_date() if as_of is None else F.to_date(F.lit(as_of)), "month")
    empty = series.agg(F.count("*").alias("_n")).filter(F.col("_n") == 0).select(
        F.date_format(anchor, "yyyy-MM").alias("last_observed_month"),
        F.date_format(F.add_months(anchor, steps), "yyyy-MM").alias("forecast_month"),
        F.lit(0.0).alias("forecast_debit_spending"),
        F.lit("No debit history (zero forecast)").alias("method"),
    )
    return found.unionByName(empty)


def category_forecast(fin: DataFrame, steps: int = 1) -> DataFrame:
    """:func:`spend_forecast` for every category's monthly debit series separately."""
    monthly = monthly_category_expense(fin)
    fc = forecast_series(monthly, ["category"], "year_month", "total_debit", steps=steps,
                         fitted_label=FITTED, short_label=SHORT, failed_label=FAILED)
    last = F.to_date(F.concat(F.col("last_period"), F.lit("-01")))
    return fc.select(
        "category",
        F.col("last_period").alias("last_observed_month"),
        F.date_format(F.add_months(last, steps), "yyyy-MM").alias("forecast_month"),
        F.col("forecast").alias("forecast_debit_spending"),
        "method",
    ).orderBy("category")


def approver_backlog(fin: DataFrame, max_days: int = 30) -> DataFrame:
    """Debits per approver and month of the transaction that were posted more than ``max_days`` calendar days after it."""
    delay = F.datediff(F.to_date("posted_at"), "txn_date")
    late = fin.filter(F.col("is_debit") & F.col("approved_by").isNotNull()).withColumn("_delay", delay).filter(F.col("_delay") > max_days)
    return (
        late.groupBy("approved_by", "year_month")
        .agg(F.count("*").alias("late_debits"), F.sum("amount").cast(MONEY).alias("late_amount"), F.max("_delay").alias("longest_delay"))
        .orderBy("approved_by", "year_month")
    )


APPROVER_BACKLOG_SQL = LEDGER_PREPARED_SQL + """
SELECT approved_by, year_month, count(*) AS late_debits, CAST(sum(amount) AS DECIMAL(28,2)) AS late_amount,
  CAST(max(date_diff('day', txn_date, CAST(posted_at AS DATE))) AS INTEGER) AS longest_delay
FROM fin WHERE is_debit AND approved_by IS NOT NULL AND date_diff('day', txn_date, CAST(posted_at AS DATE)) > 30 GROUP BY 1, 2
"""


def forecast_backtest(fin: DataFrame) -> DataFrame:
    """How :func:`category_forecast` would have done in every past month, next to repeating the month before.

    One row per category and month with debits, but the first of each category. Every forecast sees earlier
    months only.
    """
    tested = backtest_series(monthly_category_expense(fin), ["category"], "year_month", "total_debit")
    return tested.select("category", "year_month", F.col("points").alias("months_used"), "actual", "last_value", "forecast").orderBy("category", "year_month")


# --------------------------------------------------------------------------- flows

def flows_by(fin: DataFrame, key: str) -> DataFrame:
    """Per month and ``key``: credit total, debit total and net."""
    return (
        fin.filter(F.col(key).isNotNull())
        .groupBy("year_month", key)
        .agg(
            _zero_sum("amount", F.col("is_credit")).alias("total_credit"),
            _zero_sum("amount", F.col("is_debit")).alias("total_debit"),
            _zero_sum("signed_amount").alias("net"),
        )
        .orderBy("year_month", key)
    )


def flows_by_account(fin: DataFrame) -> DataFrame:
    return flows_by(fin, "account_name")


def flows_by_currency(fin: DataFrame) -> DataFrame:
    return flows_by(fin, "currency")


def _flows_sql(key: str) -> str:
    return LEDGER_PREPARED_SQL + f"""
SELECT year_month, {key},
  CAST(coalesce(sum(CASE WHEN is_credit THEN amount END), 0) AS DECIMAL(28,2)) AS total_credit,
  CAST(coalesce(sum(CASE WHEN is_debit THEN amount END), 0) AS DECIMAL(28,2)) AS total_debit,
  CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,2)) AS net
FROM fin WHERE {key} IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


FLOWS_BY_ACCOUNT_SQL = _flows_sql("account_name")
FLOWS_BY_CURRENCY_SQL = _flows_sql("currency")


# --------------------------------------------------------------------------- high amounts

def high_amount_approvers(fin: DataFrame, q: float = 0.90) -> DataFrame:
    """Approver and department behind rows at or above the overall exact ``q``-quantile."""
    threshold = exact_quantile(fin, "amount", q)
    high = fin.crossJoin(F.broadcast(threshold)).filter(F.col("amount") >= F.col("threshold"))
    return (
        high.filter(F.col("approved_by").isNotNull() & F.col("department").isNotNull())
        .groupBy("approved_by", "department")
        .agg(
            F.count("txn_id").alias("high_txn_count"),
            F.sum("amount").cast(MONEY).alias("high_txn_total"),
            mean_of("amount").alias("avg_high_txn"),
            F.max("amount").alias("max_high_txn"),
        )
        .orderBy(F.col("high_txn_total").desc(), F.col("high_txn_count").desc(), "approved_by", "department")
    )


HIGH_AMOUNT_APPROVERS_SQL = LEDGER_PREPARED_SQL + """
, thr AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.90) AS t FROM fin),
high AS (SELECT * FROM fin, thr WHERE CAST(amount AS DOUBLE) >= t)
SELECT approved_by, department, count(txn_id) AS high_txn_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS high_txn_total,
  CAST(sum(amount) AS DOUBLE) / CAST(count(amount) AS DOUBLE) AS avg_high_txn,
  max(amount) AS max_high_txn
FROM high WHERE approved_by IS NOT NULL AND department IS NOT NULL
GROUP BY 1, 2 ORDER BY 4 DESC, 3 DESC
"""


# --------------------------------------------------------------------------- type policy

def type_policy(fin: DataFrame, max_credit_share: float = 0.40) -> DataFrame:
    """Amount and share of every raw transaction type within each category, with a policy flag.

    Every category gets a row per distinct raw type, so absent pairs read 0;
    the result is that grid by definition, and it is built from the distinct
    labels, not from ledger rows. The credit type is the first raw type, in
    code-point order, that strips and lower-cases to ``credit``.
    """
    base = fin.filter(F.col("category").isNotNull() & F.col("txn_type").isNotNull())
    sums = base.groupBy("category", "txn_type").agg(F.sum("amount").cast(MONEY).alias("_amount"))
    cats = sums.groupBy("category").agg(F.sum("_amount").cast(MONEY).alias("total"))
    types = sums.select("txn_type").distinct()
    credit_type = types.filter(label_key("txn_type") == "credit").agg(F.min("txn_type").alias("_type"))
    grid = cats.crossJoin(types)
    rows = grid.join(sums, ["category", "txn_type"], "left").withColumn(
        "amount", F.coalesce(F.col("_amount"), F.lit(0)).cast(MONEY)
    )
    share = F.when(F.col("total") > 0, F.col("amount").cast("double") / F.col("total").cast("double")).otherwise(
        F.lit(0.0)
    )
    limit = F.lit(Decimal(str(max_credit_share)))
    # One row: the credit type, null when there is none.
    named = cats.crossJoin(F.broadcast(credit_type))
    credit = sums.select("category", F.col("txn_type").alias("_type"), F.col("_amount").alias("_credit"))
    review = (F.col("total") > 0) & (F.coalesce(F.col("_credit"), F.lit(0)) > limit * F.col("total"))
    flags = named.join(credit, ["category", "_type"], "left").select(
        "category", F.when(F.col("_type").isNull(), "No Credit column found")
        .when(review, "Review (high credit share)").otherwise("OK").alias("policy_flag"))
    return (
        rows.join(flags, "category")
        .select("category", "txn_type", "amount", "total", share.alias("share"), "policy_flag")
        .orderBy(F.col("total").desc(), "category", "txn_type")
    )


TYPE_POLICY_SQL = LEDGER_PREPARED_SQL + """
, b AS (SELECT * FROM fin WHERE category IS NOT NULL AND txn_type IS NOT NULL),
sums AS (SELECT category, txn_type, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM b GROUP BY 1, 2),
cats AS (SELECT category, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM sums GROUP BY 1),
types AS (SELECT DISTINCT txn_type FROM b),
ct AS (SELECT min(txn_type) AS credit_type FROM types WHERE lower(trim(txn_type)) = 'credit'),
grid AS (SELECT c.category, t.txn_type, c.total FROM cats c, types t),
cs AS (
  SELECT c.category, c.total, s.amount AS credit FROM cats c
  LEFT JOIN sums s ON s.category = c.category AND s.txn_type = (SELECT credit_type FROM ct)
)
SELECT g.category, g.txn_type, CAST(coalesce(s.amount, 0) AS DECIMAL(28,2)) AS amount, g.total,
  CASE WHEN g.total > 0 THEN CAST(coalesce(s.amount, 0) AS DOUBLE) / CAST(g.total AS DOUBLE) ELSE 0.0 END AS share,
  CASE WHEN (SELECT credit_type FROM ct) IS NULL THEN 'No Credit column found'
       WHEN cs.total > 0 AND coalesce(cs.credit, 0) > 0.40 * cs.total THEN 'Review (high credit share)'
       ELSE 'OK' END AS policy_flag
FROM grid g LEFT JOIN sums s USING (category, txn_type) JOIN cs ON cs.category = g.category
ORDER BY g.total DESC
"""


# --------------------------------------------------------------------------- report pack

REPORTS = (
    "fin_monthly_trends", "fin_budget_baseline", "fin_budget_overshoots", "fin_avg_monthly_expenditure",
    "fin_net_by_month", "fin_net_by_quarter", "fin_net_by_department", "fin_net_by_account",
    "fin_inflow_categories", "fin_outflow_categories", "fin_large_transactions",
    "fin_monthly_category_expense", "fin_category_trends", "fin_top_approvers",
    "fin_non_operational_share", "fin_spend_by_category", "fin_department_activity",
    "fin_department_anomalies", "fin_abnormal_transactions", "fin_monthly_debit_series",
    "fin_spend_forecast", "fin_flows_by_account", "fin_flows_by_currency",
    "fin_high_amount_approvers", "fin_type_policy",
)


def report_pack(ledger: DataFrame, out_dir: str, parallelism: int = REPORT_PARALLELISM) -> DataFrame:
    """Validate the ledger once, answer the fifteen questions and write the 25 reports.

    Each report is a headed CSV folder ``out_dir/<report>`` (overwritten on
    rerun); the monthly net and top-category series also feed the two charts
    (``chart_net_by_month`` and ``chart_top_category_series``). Returns
    (report, rows) for the 25 reports.
    """
    spark = ledger.sparkSession
    fin = prepare_ledger(ledger).persist()
    try:
        builders = {
            "fin_monthly_trends": monthly_trends, "fin_budget_baseline": budget_baseline,
            "fin_budget_overshoots": budget_overshoots, "fin_avg_monthly_expenditure": avg_monthly_expenditure,
            "fin_net_by_month": net_by_month, "fin_net_by_quarter": net_by_quarter,
            "fin_net_by_department": net_by_department, "fin_net_by_account": net_by_account,
            "fin_inflow_categories": inflow_categories, "fin_outflow_categories": outflow_categories,
            "fin_large_transactions": large_transactions,
            "fin_monthly_category_expense": monthly_category_expense,
            "fin_category_trends": category_trends, "fin_top_approvers": top_approvers,
            "fin_non_operational_share": non_operational_share, "fin_spend_by_category": spend_by_category,
            "fin_department_activity": department_activity, "fin_department_anomalies": department_anomalies,
            "fin_abnormal_transactions": abnormal_transactions, "fin_monthly_debit_series": monthly_debit_series,
            "fin_spend_forecast": spend_forecast, "fin_flows_by_account": flows_by_account,
            "fin_flows_by_currency": flows_by_currency, "fin_high_amount_approvers": high_amount_approvers,
            "fin_type_policy": type_policy,
        }
        reports = {name: builders[name](fin) for name in REPORTS}
        reports["chart_net_by_month"] = reports["fin_net_by_month"]
        reports["chart_top_category_series"] = top_category_series(fin)
        counts = {r.report: r.rows for r in write_reports(spark, reports, out_dir, parallelism).collect()}
        return spark.createDataFrame([(n, counts[n]) for n in REPORTS], "report string, rows bigint")
    finally:
        fin.unpersist()


# --------------------------------------------------------------------------- jobs over a table folder

def _fin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_ledger(read_table(spark, tables_dir, "ledger"))


def fin_prepare(spark, tables_dir):
    return _fin(spark, tables_dir)


def fin_monthly_trends(spark, tables_dir):
    return monthly_trends(_fin(spark, tables_dir))


def fin_budget_baseline(spark, tables_dir):
    return budget_baseline(_fin(spark, tables_dir))


def fin_budget_overshoots(spark, tables_dir):
    return budget_overshoots(_fin(spark, tables_dir))


def fin_overshoot_rate(spark, tables_dir):
    return overshoot_rate(_fin(spark, tables_dir))


def fin_avg_monthly_expenditure(spark, tables_dir):
    return avg_monthly_expenditure(_fin(spark, tables_dir))


def fin_net_by_month(spark, tables_dir):
    return net_by_month(_fin(spark, tables_dir))


def fin_net_by_quarter(spark, tables_dir):
    return net_by_quarter(_fin(spark, tables_dir))


def fin_net_by_department(spark, tables_dir):
    return net_by_department(_fin(spark, tables_dir))


def fin_net_by_account(spark, tables_dir):
    return net_by_account(_fin(spark, tables_dir))


def fin_inflow_categories(spark, tables_dir):
    return inflow_categories(_fin(spark, tables_dir))


def fin_outflow_categories(spark, tables_dir):
    return outflow_categories(_fin(spark, tables_dir))


def fin_spend_by_category(spark, tables_dir):
    return spend_by_category(_fin(spark, tables_dir))


def fin_large_transactions(spark, tables_dir):
    return large_transactions(_fin(spark, tables_dir))


def fin_large_transactions_approx(spark, tables_dir):
    return large_transactions_approx(_fin(spark, tables_dir))


def fin_monthly_category_expense(spark, tables_dir):
    return monthly_category_expense(_fin(spark, tables_dir))


def fin_category_trends(spark, tables_dir):
    return category_trends(_fin(spark, tables_dir))


def fin_top_category_series(spark, tables_dir):
    return top_category_series(_fin(spark, tables_dir))


def fin_top_approvers(spark, tables_dir):
    return top_approvers(_fin(spark, tables_dir))


def fin_approver_concentration(spark, tables_dir):
    return approver_concentration(_fin(spark, tables_dir))


def fin_duplicate_payments(spark, tables_dir):
    return duplicate_payments(_fin(spark, tables_dir))


def fin_non_operational_share(spark, tables_dir):
    return non_operational_share(_fin(spark, tables_dir))


def fin_department_activity(spark, tables_dir):
    return department_activity(_fin(spark, tables_dir))


def fin_department_anomalies(spark, tables_dir):
    return department_anomalies(_fin(spark, tables_dir))


def fin_abnormal_transactions(spark, tables_dir):
    return abnormal_transactions(_fin(spark, tables_dir))


def fin_monthly_debit_series(spark, tables_dir):
    return monthly_debit_series(_fin(spark, tables_dir))


def fin_spend_forecast(spark, tables_dir):
    return spend_forecast(_fin(spark, tables_dir))


def fin_category_forecast(spark, tables_dir):
    return category_forecast(_fin(spark, tables_dir))


def fin_approver_backlog(spark, tables_dir):
    return approver_backlog(_fin(spark, tables_dir))


def fin_forecast_backtest(spark, tables_dir):
    return forecast_backtest(_fin(spark, tables_dir))


def fin_flows_by_account(spark, tables_dir):
    return flows_by_account(_fin(spark, tables_dir))


def fin_flows_by_currency(spark, tables_dir):
    return flows_by_currency(_fin(spark, tables_dir))


def fin_high_amount_approvers(spark, tables_dir):
    return high_amount_approvers(_fin(spark, tables_dir))


def fin_type_policy(spark, tables_dir):
    return type_policy(_fin(spark, tables_dir))


def finance_report_pack(spark, tables_dir):
    """The whole finance job, writing its reports below the session's shared work folder."""
    return report_pack(read_table(spark, tables_dir, "ledger"), work_dir(spark, "finance_reports"))

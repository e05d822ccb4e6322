"""Insurance enrollment: loading the five tables, checking their keys and references,
timing discrepancy resolution and rebuilding user sessions from the audit log.

Members, plans, enrollments, the discrepancies raised on them and the audit
log of user actions. Loading does not enforce keys and does not assume date
order; the integrity job counts what a relational schema would have refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.joins import stored
from bizlens.operators.keys import assign_keys
from bizlens.operators.quantiles import exact_quantile
from bizlens.operators.quality import count_rows, foreign_key_violations, key_violation_count, rule_table
from bizlens.sources.catalog import append_rows, create_table, table_row_counts
from bizlens.sources.tables import SCHEMAS, read_table

TABLES = ("members", "plans", "enrollments", "discrepancies", "audit_log")
KEYS = {
    "members": "member_id", "plans": "plan_id", "enrollments": "enrollment_id",
    "discrepancies": "discrepancy_id", "audit_log": "audit_id",
}


def load(tables: dict[str, DataFrame], database: str = "enrollment") -> DataFrame:
    """Create the ``enrollment`` namespace with five typed tables and load every row by name.

    Repeated keys are kept. A rerun replaces the rows, so it leaves the same
    tables. Returns (table_name, rows).
    """
    spark = next(iter(tables.values())).sparkSession
    names = []
    for t in TABLES:
        full = create_table(spark, database, t, SCHEMAS[t])
        append_rows(spark, full, tables[t], replace=True)
        names.append(full)
    return table_row_counts(spark, names)


def integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Eight rules: the five primary keys and three references implied by column names."""
    spark = tables["members"].sparkSession
    rules = {f"{t}_pk": (t, key_violation_count(tables[t], [KEYS[t]])) for t in TABLES}
    rules["enrollment_member"] = (
        "enrollments", count_rows(foreign_key_violations(tables["enrollments"], tables["members"], "member_id"))
    )
    rules["enrollment_plan"] = (
        "enrollments", count_rows(foreign_key_violations(tables["enrollments"], tables["plans"], "plan_id"))
    )
    rules["discrepancy_enrollment"] = (
        "discrepancies",
        count_rows(foreign_key_violations(tables["discrepancies"], tables["enrollments"], "enrollment_id")),
    )
    return rule_table(spark, rules)


def _pk_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}_pk' AS rule, '{table}' AS table_name,
  (SELECT count(*) FROM {table} WHERE {key} IS NULL) +
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)), 0) AS violations"""


def _fk_sql(rule: str, child: str, parent: str, col: str) -> str:
    return f"""SELECT '{rule}', '{child}', count(*) FROM {child} c
  WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})"""


INTEGRITY_SQL = "\nUNION ALL ".join(
    [_pk_sql(t, KEYS[t]) for t in TABLES]
    + [
        _fk_sql("enrollment_member", "enrollments", "members", "member_id"),
        _fk_sql("enrollment_plan", "enrollments", "plans", "plan_id"),
        _fk_sql("discrepancy_enrollment", "discrepancies", "enrollments", "enrollment_id"),
    ]
)

LOAD_SQL = "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in TABLES)


# --------------------------------------------------------------------------- discrepancy resolution

def discrepancy_resolution(discrepancies: DataFrame) -> DataFrame:
    """How long each issue type takes to resolve, in days from ``reported_on`` to ``resolved_on``.

    Per issue type: all issues, open ones (no ``resolved_on``), ones resolved
    before they were reported (``invalid_dates``, left out of the timings), the
    resolved ones that are timed, and their mean, median and 90th-percentile
    days (linear interpolation between order statistics). The quantiles are
    exact without holding an issue type's rows in one buffer.
    """
    days = F.datediff("resolved_on", "reported_on")
    d = discrepancies.select("issue_type", "resolved_on", days.alias("_days"))
    counts = d.groupBy("issue_type").agg(
        F.count("*").alias("issues"),
        F.count_if(F.col("resolved_on").isNull()).alias("open_issues"),
        F.count_if(F.col("_days") < 0).alias("invalid_dates"),
        F.count_if(F.col("_days") >= 0).alias("resolved_issues"),
        F.avg(F.when(F.col("_days") >= 0, F.col("_days"))).alias("mean_days"),
    )
    # Two key columns keep a null issue type a group of its own in the quantile joins.
    keyed = d.filter(F.col("_days") >= 0).select(
        F.col("issue_type").isNull().alias("_null"), F.coalesce("issue_type", F.lit("")).alias("_it"), "_days"
    )
    keys = ["_null", "_it"]
    med = exact_quantile(keyed, "_days", 0.5, by=keys).withColumnRenamed("threshold", "median_days")
    p90 = exact_quantile(keyed, "_days", 0.9, by=keys).withColumnRenamed("threshold", "p90_days")
    counts = counts.withColumns(
        {"_null": F.col("issue_type").isNull(), "_it": F.coalesce("issue_type", F.lit(""))}
    )
    return (
        counts.join(med, keys, "left").join(p90, keys, "left")
        .select("issue_type", "issues", "open_issues", "invalid_dates", "resolved_issues",
                "mean_days", "median_days", "p90_days")
        .orderBy(F.col("issue_type").asc_nulls_last())
    )


DISCREPANCY_RESOLUTION_SQL = """
WITH d AS (SELECT issue_type, resolved_on, date_diff('day', reported_on, resolved_on) AS days FROM discrepancies)
SELECT issue_type, count(*) AS issues,
  count(*) FILTER (WHERE resolved_on IS NULL) AS open_issues,
  count(*) FILTER (WHERE days < 0) AS invalid_dates,
  count(*) FILTER (WHERE days >= 0) AS resolved_issues,
  avg(days) FILTER (WHERE days >= 0) AS mean_days,
  quantile_cont(days, 0.5) FILTER (WHERE days >= 0) AS median_days,
  quantile_cont(days, 0.9) FILTER (WHERE days >= 0) AS p90_days
FROM d GROUP BY issue_type
"""


# --------------------------------------------------------------------------- user sessions

LOGIN, LOGOUT = "LOGIN", "LOGOUT"


def event_slices(events: DataFrame) -> DataFrame:
    """``events`` with ``_slice``, numbered in order of user, time, id and action; stored, so that every reader sees the same slices."""
    return stored(events.repartitionByRange("user_id", "action_timestamp", "audit_id", "_act").withColumn("_slice", F.spark_partition_id()), "event_slices")


def user_sessions(audit_log: DataFrame) -> DataFrame:
    """User sessions from the audit log: each LOGIN opens one, the next LOGOUT closes it.

    Events are ordered per user by ``action_timestamp`` (then ``audit_id`` and
    action), not by arrival, so late rows land in the session they belong to.
    Action types are compared trimmed and upper-cased. Per session: login and
    logout times (no logout before the next login leaves it open, with null
    ``logout_at`` and ``duration_seconds``), the other actions in between, and
    the actions logged after the logout but before the next login (a sign of
    a shared or hijacked session). Events before a user's first login belong
    to no session; rows without user or timestamp are left out.

    All events are cut into slices of about equal size in order of user and time.
    Login and logout counts run within a user's part of a slice and start from
    the counts of that user's earlier slices (a window over one row per user and slice).
    However many events a user has, or has in one second, no task holds them
    all, and sessions are then plain partial aggregates.
    """
    act = F.upper(F.trim("action_type"))
    ev = audit_log.filter(F.col("user_id").isNotNull() & F.col("action_timestamp").isNotNull()).select(
        "user_id", "audit_id", "action_timestamp", act.alias("_act"))
    ev = event_slices(ev).withColumns(
        {"_in": F.coalesce((F.col("_act") == LOGIN).cast("long"), F.lit(0)),
         "_out": F.coalesce((F.col("_act") == LOGOUT).cast("long"), F.lit(0))}
    )
    per_slice = ev.groupBy("user_id", "_slice").agg(F.sum("_in").alias("_din"), F.sum("_out").alias("_dout"))
    earlier = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        "user_id", "_slice",
        F.coalesce(F.sum("_din").over(earlier), F.lit(0)).alias("_in0"),
        F.coalesce(F.sum("_dout").over(earlier), F.lit(0)).alias("_out0"),
    )
    running = Window.partitionBy("user_id", "_slice").orderBy(
        "action_timestamp", "audit_id", "_act"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ev.withColumns(
        {"_n": F.sum("_in").over(running), "_l": F.sum("_out").over(running)}
    ).join(offsets, ["user_id", "_slice"]).select(
        "user_id", "action_timestamp", "_act",
        (F.col("_n") + F.col("_in0")).alias("_n"), (F.col("_l") + F.col("_out0")).alias("_l"),
    )
    other = ~F.coalesce(F.col("_act").isin(LOGIN, LOGOUT), F.lit(False))
    # Rows sharing a logout count: the login's level holds the actions before the first logout.
    levels = numbered.filter(F.col("_n") >= 1).groupBy("user_id", "_n", "_l").agg(
        F.min(F.when(F.col("_act") == LOGIN, F.col("action_timestamp"))).alias("_login"),
        F.min(F.when(F.col("_act") == LOGOUT, F.col("action_timestamp"))).alias("_logout"),
        F.count_if(other).alias("_acts"),
    )
    sessions = levels.groupBy("user_id", "_n").agg(
        F.min("_login").alias("login_at"),
        F.min("_logout").alias("logout_at"),
        F.min(F.struct("_l", "_acts")).alias("_first"),
        F.sum("_acts").alias("_all"),
    )
    duration = F.timestamp_diff("MICROSECOND", F.col("login_at"), F.col("logout_at"))
    return sessions.select(
        "user_id", F.col("_n").alias("session_no"), "login_at", "logout_at",
        (duration / F.lit(1_000_000.0)).alias("duration_seconds"),
        F.col("_first._acts").alias("actions"),
        (F.col("_all") - F.col("_first._acts")).alias("actions_after_logout"),
    )


USER_SESSIONS_SQL = """
WITH ev AS (
  SELECT user_id, audit_id, action_timestamp, upper(trim(action_type)) AS act FROM audit_log
  WHERE user_id IS NOT NULL AND action_timestamp IS NOT NULL
), numbered AS (
  SELECT *,
    sum(CASE WHEN act = 'LOGIN' THEN 1 ELSE 0 END) OVER w AS n,
    sum(CASE WHEN act = 'LOGOUT' THEN 1 ELSE 0 END) OVER w AS l
  FROM ev
  WINDOW w AS (PARTITION BY user_id ORDER BY action_timestamp NULLS FIRST, audit_id NULLS FIRST, act NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT user_id, n, min(l) AS l0,
    min(action_timestamp) FILTER (WHERE act = 'LOGIN') AS login_at,
    min(action_timestamp) FILTER (WHERE act = 'LOGOUT') AS logout_at
  FROM numbered WHERE n >= 1 GROUP BY 1, 2
)
SELECT s.user_id, CAST(s.n AS BIGINT) AS session_no, login_at, logout_at,
  (epoch_us(logout_at) - epoch_us(login_at)) / 1000000.0 AS duration_seconds,
  count(*) FILTER (WHERE coalesce(act NOT IN ('LOGIN', 'LOGOUT'), true) AND x.l = s.l0) AS actions,
  count(*) FILTER (WHERE coalesce(act NOT IN ('LOGIN', 'LOGOUT'), true) AND x.l > s.l0) AS actions_after_logout
FROM s JOIN numbered x ON x.user_id = s.user_id AND x.n = s.n
GROUP BY s.user_id, s.n, login_at, logout_at
"""


# --------------------------------------------------------------------------- plans over time


def _plan_spells(enrollments: DataFrame) -> DataFrame:
    """Enrolled applications in order, each with the member's next one (``next_plan``, ``next_on``, null for the last).

    Rows are numbered over all members at once and joined to the row that
    follows, so a member with very many applications is no single task.
    """
    enrolled = enrollments.filter(F.lower("status") == "enrolled").select("member_id", "enrolled_on", "enrollment_id", "plan_id")
    rows = assign_keys(enrolled, ["member_id", "enrolled_on", "enrollment_id"], out="_n")
    later = rows.select((F.col("_n") - 1).alias("_n"), F.col("member_id").alias("_m"), F.col("plan_id").alias("next_plan"), F.col("enrolled_on").alias("next_on"))
    same = F.col("member_id") == F.col("_m")
    return rows.join(later, "_n", "left").select(
        "plan_id", "enrolled_on", F.when(same, F.col("next_plan")).alias("next_plan"), F.when(same, F.col("next_on")).alias("next_on"))


def plan_switches(enrollments: DataFrame) -> DataFrame:
    """How often members moved from one plan to another with their next enrolled application."""
    return (
        _plan_spells(enrollments).filter(F.col("next_plan") != F.col("plan_id"))
        .groupBy(F.col("plan_id").alias("from_plan_id"), F.col("next_plan").alias("to_plan_id")).agg(F.count("*").alias("switches"))
    )


PLAN_SWITCHES_SQL = """
WITH e AS (
  SELECT plan_id, lead(plan_id) OVER (PARTITION BY member_id ORDER BY enrolled_on, enrollment_id) AS next_plan
  FROM enrollments WHERE lower(status) = 'enrolled'
)
SELECT plan_id AS from_plan_id, next_plan AS to_plan_id, count(*) AS switches FROM e WHERE next_plan <> plan_id GROUP BY 1, 2
"""


def premium_by_month(enrollments: DataFrame, plans: DataFrame) -> DataFrame:
    """Members on each plan at the end of every month, and their premiums together.

    A member is on the plan of the latest enrolled application until the next
    one. Joining and leaving are added up per plan and month and then summed along the months.
    """
    month = lambda c: F.trunc(c, "month")
    moves = _plan_spells(enrollments).select("plan_id", F.explode(F.array(
        F.struct(month("enrolled_on").alias("month"), F.lit(1).alias("by")),
        F.struct(month("next_on").alias("month"), F.lit(-1).alias("by")))).alias("_m")).filter(F.col("_m.month").isNotNull())
    per_month = moves.groupBy("plan_id", F.col("_m.month").alias("month")).agg(F.sum("_m.by").alias("_by"))
    months = per_month.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).alias("month"))
    grid = per_month.select("plan_id").distinct().crossJoin(months)
    along = Window.partitionBy("plan_id").orderBy("month")
    members = grid.join(per_month, ["plan_id", "month"], "left").select("plan_id", "month", F.sum(F.coalesce("_by", F.lit(0))).over(along).alias("members"))
    return members.filter(F.col("members") > 0).join(plans.select("plan_id", "premium"), "plan_id", "left").select(
        F.date_format("month", "yyyy-MM").alias("year_month"), "plan_id", "members",
        (F.col("members").cast("decimal(17,0)") * F.col("premium")).cast("decimal(28,0)").alias("premium"))


PREMIUM_BY_MONTH_SQL = """
WITH e AS (SELECT member_id, plan_id, enrolled_on, enrollment_id FROM enrollments WHERE lower(status) = 'enrolled'),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(enrolled_on)), date_trunc('month', max(enrolled_on)), INTERVAL 1 MONTH)) AS DATE) AS month FROM e),
l AS (
  SELECT m.month, e.member_id, arg_max(e.plan_id, (e.enrolled_on, e.enrollment_id)) AS plan_id
  FROM m JOIN e ON e.enrolled_on < m.month + INTERVAL 1 MONTH GROUP BY 1, 2
), c AS (SELECT month, plan_id, count(*) AS members FROM l GROUP BY 1, 2)
SELECT strftime(month, '%Y-%m') AS year_month, c.plan_id, members, CAST(members * p.premium AS DECIMAL(28,0)) AS premium
FROM c LEFT JOIN plans p ON p.plan_id = c.plan_id
"""


# --------------------------------------------------------------------------- finding discrepancies

NEW_ISSUES = "new_discrepancies"


def discrepancy_scan(tables: dict[str, DataFrame], database: str = "enrollment") -> DataFrame:
    """Every enrollment with an issue of the four known types, and whether it is reported already.

    ``Invalid ID``: the member or the plan is unknown. ``Incomplete Info``: a column is null.
    ``Duplicate Record``: another enrollment has the same member, plan and day. ``Data Mismatch``: the
    member id stands for several people. Issues not yet reported replace the table ``NEW_ISSUES`` of
    ``database``, so a rerun leaves the same table. Returns (enrollment_id, issue_type, reported).
    """
    e, members = tables["enrollments"], tables["members"]
    spark = e.sparkSession
    shared = members.groupBy("member_id").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    same = ["member_id", "plan_id", "enrolled_on"]
    repeated = e.groupBy(*same).agg(F.count_distinct("enrollment_id").alias("_n")).filter(F.col("_n") > 1)
    incomplete = F.lit(False)
    for c in e.columns:
        incomplete = incomplete | F.col(c).isNull()
    found = {
        "Invalid ID": e.join(members, "member_id", "left_anti").select("enrollment_id").unionByName(
            e.join(tables["plans"], "plan_id", "left_anti").select("enrollment_id")),
        "Incomplete Info": e.filter(incomplete).select("enrollment_id"),
        "Duplicate Record": e.join(repeated, same, "left_semi").select("enrollment_id"),
        "Data Mismatch": e.join(shared, "member_id", "left_semi").select("enrollment_id"),
    }
    parts = [df.distinct().withColumn("issue_type", F.lit(name)) for name, df in found.items()]
    issues = parts[0]
    for part in parts[1:]:
        issues = issues.unionByName(part)
    known = tables["discrepancies"].select("enrollment_id", F.lower("issue_type").alias("_type")).distinct().withColumn("_known", F.lit(True))
    rows = issues.withColumn("_type", F.lower("issue_type")).join(known, ["enrollment_id", "_type"], "left").select(
        "enrollment_id", "issue_type", F.coalesce("_known", F.lit(False)).alias("reported"))
    new = rows.filter(~F.col("reported")).select("enrollment_id", "issue_type")
    append_rows(spark, create_table(spark, database, NEW_ISSUES, new.schema), new, replace=True)
    return rows


DISCREPANCY_SCAN_SQL = """
WITH i AS (
  SELECT enrollment_id, 'Invalid ID' AS issue_type FROM enrollments e
  WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = e.member_id)
    OR NOT EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = e.plan_id)
  UNION SELECT enrollment_id, 'Incomplete Info' FROM enrollments
  WHERE enrollment_id IS NULL OR member_id IS NULL OR plan_id IS NULL OR enrolled_on IS NULL OR status IS NULL OR submitted_by IS NULL
  UNION SELECT enrollment_id, 'Duplicate Record' FROM enrollments a WHERE EXISTS (
    SELECT 1 FROM enrollments b WHERE b.member_id = a.member_id AND b.plan_id = a.plan_id
      AND b.enrolled_on = a.enrolled_on AND b.enrollment_id <> a.enrollment_id)
  UNION SELECT enrollment_id, 'Data Mismatch' FROM enrollments
  WHERE member_id IN (SELECT member_id FROM members GROUP BY 1 HAVING count(*) > 1)
)
SELECT enrollment_id, issue_type, EXISTS (
  SELECT 1 FROM discrepancies d WHERE d.enrollment_id = i.enrollment_id AND lower(d.issue_type) = lower(i.issue_type)) AS reported
FROM i
"""


# --------------------------------------------------------------------------- jobs over a table folder


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in TABLES}


def enrollment_load(spark, tables_dir):
    return load(_tables(spark, tables_dir))


def enrollment_integrity(spark, tables_dir):
    return integrity(_tables(spark, tables_dir))


def enrollment_discrepancy_resolution(spark, tables_dir):
    return discrepancy_resolution(read_table(spark, tables_dir, "discrepancies"))


def audit_log_sessions(spark, tables_dir):
    return user_sessions(read_table(spark, tables_dir, "audit_log"))


def enrollment_plan_switches(spark, tables_dir):
    return plan_switches(read_table(spark, tables_dir, "enrollments"))


def enrollment_premium_by_month(spark, tables_dir):
    return premium_by_month(read_table(spark, tables_dir, "enrollments"), read_table(spark, tables_dir, "plans"))


def enrollment_discrepancy_scan(spark, tables_dir):
    return discrepancy_scan({t: read_table(spark, tables_dir, t) for t in ("members", "plans", "enrollments", "discrepancies")})

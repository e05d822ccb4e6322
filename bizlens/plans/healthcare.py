"""Hospital admission queries.

One row per hospital stay. Groups compare text exactly and keep a null key
as its own group (``count(col)`` gives it 0); predicates on text ignore
letter case. Money is a double: it is rounded half away from zero after a
cast to decimal, so a bill of 1.005 rounds to 1.01.

``*_SQL`` constants state the queries in DuckDB SQL over a view ``admissions``.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import days_between
from bizlens.functions.text import equals_ignore_case, regex_ignore_case
from bizlens.operators.joins import is_small, join_small, stored
from bizlens.session import REPORT_PARALLELISM, work_dir
from bizlens.sources.files import store_reports
from bizlens.sources.tables import SCHEMAS, read_table

# Default recipient-name pattern for the donor matching queries.
DEFAULT_NAME_PATTERN = "^mor"
# Status message shown for each test result.
STATUS_INCONCLUSIVE = "Need More Checks / CANNOT be Discharged"
STATUS_NORMAL = "Can take discharge, But need to follow Prescribed medications timely"
STATUS_ABNORMAL = "Needs more attention and more tests"
def money(col: str | Column, places: int, precision: int = 20) -> Column:
    """Round a double half away from zero to ``places`` decimals, as a decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,10)"), places).cast(f"decimal({precision},{places})")


def stay_days(df: DataFrame) -> Column:
    return days_between("discharge_date", "date_of_admission")


def record_count(adm: DataFrame) -> DataFrame:
    """Number of rows."""
    return adm.agg(F.count("*").alias("records"))


RECORD_COUNT_SQL = "SELECT count(*) AS records FROM admissions"


def max_age(adm: DataFrame) -> DataFrame:
    """Greatest age."""
    return adm.agg(F.max("age").alias("max_age"))


MAX_AGE_SQL = "SELECT max(age) AS max_age FROM admissions"


def average_age(adm: DataFrame) -> DataFrame:
    """Mean age rounded to a whole number, computed on the exact sum."""
    mean = F.sum("age").cast("decimal(20,0)") / F.count("age").cast("decimal(20,0)")
    return adm.agg(F.round(mean, 0).cast("decimal(14,0)").alias("avg_age"))


AVERAGE_AGE_SQL = (
    "SELECT CAST(round(CAST(sum(age) AS DECIMAL(38,10)) / count(age), 0) AS DECIMAL(14,0)) AS avg_age "
    "FROM admissions"
)


def counts_by(adm: DataFrame, key: str, out: str = "total") -> DataFrame:
    """Rows with a non-null ``key`` per distinct value; the null group shows 0."""
    return adm.groupBy(key).agg(F.count(key).alias(out))


def age_counts(adm: DataFrame) -> DataFrame:
    """Admissions per age, oldest first."""
    return counts_by(adm, "age").orderBy(F.col("age").desc_nulls_last())


AGE_COUNTS_SQL = "SELECT age, count(age) AS total FROM admissions GROUP BY 1"


def busiest_ages(adm: DataFrame) -> DataFrame:
    """Age counts, busiest first, numbered by position (a window over the small age table)."""
    order = [F.col("total").desc(), F.col("age").desc_nulls_last()]
    counted = counts_by(adm, "age")
    return counted.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", "age", "total"
    ).orderBy("position")


BUSIEST_AGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, age DESC NULLS LAST) AS INTEGER) AS position, age, total
FROM (SELECT age, count(age) AS total FROM admissions GROUP BY 1)
"""


def age_ranking(adm: DataFrame) -> DataFrame:
    """Ages whose count exceeds the age itself, dense-ranked by count then age."""
    kept = counts_by(adm, "age").filter(F.col("age").isNotNull() & (F.col("total") > F.col("age")))
    w = Window.orderBy(F.col("total").desc(), F.col("age").desc())
    return kept.withColumn("ranking", F.dense_rank().over(w).cast("int")).orderBy("ranking")


AGE_RANKING_SQL = """
SELECT age, total, CAST(dense_rank() OVER (ORDER BY total DESC, age DESC) AS INTEGER) AS ranking
FROM (SELECT age, count(age) AS total FROM admissions GROUP BY 1) WHERE age IS NOT NULL AND total > age
"""


def condition_counts(adm: DataFrame) -> DataFrame:
    """Admissions per medical condition, most first."""
    return counts_by(adm, "medical_condition").orderBy(F.col("total").desc(), "medical_condition")


CONDITION_COUNTS_SQL = "SELECT medical_condition, count(medical_condition) AS total FROM admissions GROUP BY 1"


def medication_rank(adm: DataFrame) -> DataFrame:
    """Medication counts ranked within each condition (ties share a rank, then skip)."""
    counted = adm.groupBy("medical_condition", "medication").agg(F.count("medication").alias("total"))
    w = Window.partitionBy("medical_condition").orderBy(F.col("total").desc())
    return counted.withColumn("rank_medicine", F.rank().over(w).cast("int")).orderBy(
        "medical_condition", "rank_medicine", "medication"
    )


MEDICATION_RANK_SQL = """
SELECT medical_condition, medication, total,
  CAST(rank() OVER (PARTITION BY medical_condition ORDER BY total DESC) AS INTEGER) AS rank_medicine
FROM (SELECT medical_condition, medication, count(medication) AS total FROM admissions GROUP BY 1, 2)
"""


def insurer_counts(adm: DataFrame) -> DataFrame:
    """Admissions per insurer, most first."""
    return counts_by(adm, "insurance_provider").orderBy(F.col("total").desc(), "insurance_provider")


INSURER_COUNTS_SQL = "SELECT insurance_provider, count(insurance_provider) AS total FROM admissions GROUP BY 1"


def hospital_counts(adm: DataFrame) -> DataFrame:
    """Admissions per hospital, most first."""
    return counts_by(adm, "hospital").orderBy(F.col("total").desc(), "hospital")


HOSPITAL_COUNTS_SQL = "SELECT hospital, count(hospital) AS total FROM admissions GROUP BY 1"


def billing_by_condition(adm: DataFrame) -> DataFrame:
    """Mean bill per condition to two places."""
    return adm.groupBy("medical_condition").agg(money(F.avg("billing_amount"), 2).alias("avg_billing")).orderBy(
        "medical_condition"
    )


BILLING_BY_CONDITION_SQL = """
SELECT medical_condition, CAST(round(CAST(avg(billing_amount) AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS avg_billing
FROM admissions GROUP BY 1
"""


def hospital_billing(adm: DataFrame) -> DataFrame:
    """Each stay with its hospital's total of bills rounded to cents one by one.

    The hospital totals are aggregated (hospitals are skewed, so no window over
    raw rows) and joined back.
    """
    totals = adm.groupBy(F.col("hospital").alias("_h")).agg(
        F.sum(money("billing_amount", 2)).cast("decimal(28,2)").alias("total_amount")
    )
    return (
        adm.join(totals, F.col("hospital").eqNullSafe(F.col("_h")), "left")
        .select(
            "admission_id", "medical_condition", "name", "hospital",
            stay_days(adm).alias("number_of_days"), "total_amount",
        )
        .orderBy("medical_condition", "admission_id")
    )


HOSPITAL_BILLING_SQL = """
WITH t AS (
  SELECT hospital, CAST(sum(round(CAST(billing_amount AS DECIMAL(38,10)), 2)) AS DECIMAL(28,2)) AS total_amount
  FROM admissions GROUP BY 1
)
SELECT admission_id, medical_condition, name, a.hospital,
  CAST(date_diff('day', date_of_admission, discharge_date) AS INTEGER) AS number_of_days, total_amount
FROM admissions a LEFT JOIN t ON a.hospital IS NOT DISTINCT FROM t.hospital
"""


def patient_stays(adm: DataFrame) -> DataFrame:
    """Every stay with its bill to cents and days in hospital."""
    return adm.select(
        "admission_id", "name", "medical_condition", money("billing_amount", 2).alias("billing_amount"),
        "hospital", stay_days(adm).alias("total_hospitalized_days"),
    )


PATIENT_STAYS_SQL = """
SELECT admission_id, name, medical_condition,
  CAST(round(CAST(billing_amount AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS billing_amount, hospital,
  CAST(date_diff('day', date_of_admission, discharge_date) AS INTEGER) AS total_hospitalized_days
FROM admissions
"""


def normal_discharges(adm: DataFrame) -> DataFrame:
    """Stays whose test result is Normal in any letter case."""
    return (
        adm.filter(equals_ignore_case("test_results", "Normal"))
        .select(
            "admission_id", "medical_condition", "hospital",
            stay_days(adm).alias("total_hospitalized_days"), "test_results",
        )
        .orderBy("medical_condition", "hospital", "admission_id")
    )


NORMAL_DISCHARGES_SQL = """
SELECT admission_id, medical_condition, hospital,
  CAST(date_diff('day', date_of_admission, discharge_date) AS INTEGER) AS total_hospitalized_days, test_results
FROM admissions WHERE lower(test_results) = 'normal'
"""


def blood_type_by_age(adm: DataFrame, lo: int = 20, hi: int = 45) -> DataFrame:
    """Count of each blood type per age within ``[lo, hi]``."""
    return (
        adm.filter(F.col("age").between(lo, hi))
        .groupBy("age", "blood_type")
        .agg(F.count("blood_type").alias("count_blood_type"))
        .orderBy(F.col("blood_type").desc(), "age")
    )


BLOOD_TYPE_BY_AGE_SQL = """
SELECT age, blood_type, count(blood_type) AS count_blood_type FROM admissions
WHERE age BETWEEN 20 AND 45 GROUP BY 1, 2
"""


def universal_blood_counts(adm: DataFrame) -> DataFrame:
    """One row with the O- and AB+ counts; no row for an empty table. One pass."""
    bt = F.lower("blood_type")
    return adm.agg(
        F.count("*").alias("_n"),
        F.count_if(bt == "o-").alias("universal_donor"),
        F.count_if(bt == "ab+").alias("universal_receiver"),
    ).filter(F.col("_n") > 0).drop("_n")


UNIVERSAL_BLOOD_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE lower(blood_type) = 'o-') AS universal_donor,
  count(*) FILTER (WHERE lower(blood_type) = 'ab+') AS universal_receiver
FROM admissions HAVING count(*) > 0
"""


def _donors(adm: DataFrame, donor_age: Sequence[int]) -> DataFrame:
    lo, hi = donor_age
    return adm.filter(
        (F.lower("blood_type") == "o-") & F.col("age").between(lo, hi) & F.col("hospital").isNotNull()
    ).select(
        F.col("admission_id").alias("donor_id"), F.col("name").alias("donor_name"), F.col("age").alias("donor_age"),
        F.col("blood_type").alias("donor_blood_type"), F.col("hospital").alias("donor_hospital"),
    )


def _recipients(adm: DataFrame, name_pattern: str) -> DataFrame:
    return adm.filter(
        (F.lower("blood_type") == "ab+") & regex_ignore_case("name", name_pattern) & F.col("hospital").isNotNull()
    ).select(
        F.col("admission_id").alias("receiver_id"), F.col("name").alias("receiver_name"),
        F.col("age").alias("receiver_age"), F.col("blood_type").alias("receiver_blood_type"),
        F.col("hospital").alias("receiver_hospital"),
    )


def blood_matches(adm: DataFrame, name_pattern: str = DEFAULT_NAME_PATTERN,
                  donor_age: Sequence[int] = (20, 40)) -> DataFrame:
    """Every O- donor in the age range paired with every AB+ recipient whose name matches.

    The result is the full donor x recipient product, as asked. Spark sends the
    smaller side to all tasks when its size allows and splits both otherwise.
    """
    pairs = _donors(adm, donor_age).crossJoin(_recipients(adm, name_pattern))
    return pairs.select(
        "donor_id", "donor_name", "donor_age", "donor_blood_type", "donor_hospital",
        "receiver_id", "receiver_name", "receiver_age", "receiver_blood_type", "receiver_hospital",
    )


BLOOD_MATCHES_SQL = f"""
SELECT d.admission_id AS donor_id, d.name AS donor_name, d.age AS donor_age, d.blood_type AS donor_blood_type,
  d.hospital AS donor_hospital, r.admission_id AS receiver_id, r.name AS receiver_name, r.age AS receiver_age,
  r.blood_type AS receiver_blood_type, r.hospital AS receiver_hospital
FROM admissions d, admissions r
WHERE lower(d.blood_type) = 'o-' AND d.age BETWEEN 20 AND 40 AND d.hospital IS NOT NULL
  AND lower(r.blood_type) = 'ab+' AND regexp_matches(r.name, '(?i){DEFAULT_NAME_PATTERN}') AND r.hospital IS NOT NULL
"""


def ranked_blood_matches(adm: DataFrame, name_pattern: str = DEFAULT_NAME_PATTERN, k: int = 5,
                         donor_age: Sequence[int] = (20, 40)) -> DataFrame:
    """The ``k`` best donors for each matching recipient: same hospital first, then donor id.

    Never forms the donor x recipient product. Any donor in a recipient's top
    ``k`` is among the first ``k`` donors of its own hospital, so only that
    short list (``k`` rows per hospital, cut on the map side before the
    shuffle) is searched. A recipient's own-hospital candidates come from an
    equi-join on the hospital, at most ``k`` rows. Its other-hospital
    candidates are the first ``2k`` rows of the short list overall: no
    hospital has more than ``k`` rows there, so they always hold the first
    ``k`` donors outside any one hospital. That fixed ``2k``-row list is
    broadcast; each recipient sees at most ``3k`` candidates.
    """
    order = ["donor_id", "donor_name", "donor_age"]
    donors = _donors(adm, donor_age).select("donor_id", "donor_name", "donor_age", "donor_hospital")
    recipients = (
        _recipients(adm, name_pattern)
        .select("receiver_id", "receiver_name", "receiver_hospital")
        .dropDuplicates(["receiver_id"])
    )
    by_hospital = Window.partitionBy("donor_hospital").orderBy(*order)
    shortlist = donors.withColumn("_r", F.row_number().over(by_hospital)).filter(F.col("_r") <= k).drop("_r")
    same = recipients.join(shortlist, F.col("receiver_hospital") == F.col("donor_hospital"))
    first = F.broadcast(shortlist.orderBy(*order).limit(2 * k))
    other = recipients.join(first, F.col("receiver_hospital") != F.col("donor_hospital"))
    cand = same.unionByName(other).withColumn(
        "same_hospital", F.col("receiver_hospital") == F.col("donor_hospital")
    )
    w = Window.partitionBy("receiver_id").orderBy(F.col("same_hospital").desc(), *order)
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(
        "receiver_id", "rank", "donor_id", "same_hospital", "donor_name", "donor_age", "donor_hospital",
        "receiver_name", "receiver_hospital",
    ).orderBy("receiver_id", "rank")


RANKED_BLOOD_MATCHES_SQL = f"""
WITH d AS (
  SELECT admission_id AS donor_id, name AS donor_name, age AS donor_age, hospital AS donor_hospital
  FROM admissions WHERE lower(blood_type) = 'o-' AND age BETWEEN 20 AND 40 AND hospital IS NOT NULL
), r AS (
  SELECT DISTINCT ON (admission_id) admission_id AS receiver_id, name AS receiver_name, hospital AS receiver_hospital
  FROM admissions WHERE lower(blood_type) = 'ab+' AND regexp_matches(name, '(?i){DEFAULT_NAME_PATTERN}')
    AND hospital IS NOT NULL
), p AS (
  SELECT r.*, d.*, receiver_hospital = donor_hospital AS same_hospital,
    CAST(row_number() OVER (PARTITION BY receiver_id ORDER BY receiver_hospital = donor_hospital DESC, donor_id) AS INTEGER) AS rank
  FROM r, d
)
SELECT receiver_id, rank, donor_id, same_hospital, donor_name, donor_age, donor_hospital, receiver_name, receiver_hospital
FROM p WHERE rank <= 5
"""


def admissions_in_years(adm: DataFrame, years: Sequence[int] = (2024, 2025)) -> DataFrame:
    """Admissions per hospital over the given years, written as date ranges so they reach the scan."""
    cond = None
    for y in sorted(set(years)):
        c = (F.col("date_of_admission") >= F.lit(f"{y}-01-01").cast("date")) & (
            F.col("date_of_admission") < F.lit(f"{y + 1}-01-01").cast("date")
        )
        cond = c if cond is None else (cond | c)
    return (
        adm.filter(cond).groupBy("hospital").agg(F.count("*").alias("total_admitted"))
        .orderBy(F.col("total_admitted").desc(), "hospital")
    )


ADMISSIONS_IN_YEARS_SQL = """
SELECT hospital, count(*) AS total_admitted FROM admissions
WHERE year(date_of_admission) IN (2024, 2025) GROUP BY 1
"""


def insurer_billing_range(adm: DataFrame) -> DataFrame:
    """Mean, least and greatest bill per insurer, each to whole units."""
    return adm.groupBy("insurance_provider").agg(
        money(F.avg("billing_amount"), 0).alias("average_amount"),
        money(F.min("billing_amount"), 0).alias("minimum_amount"),
        money(F.max("billing_amount"), 0).alias("maximum_amount"),
    ).orderBy("insurance_provider")


INSURER_BILLING_RANGE_SQL = """
SELECT insurance_provider,
  CAST(round(CAST(avg(billing_amount) AS DECIMAL(38,10)), 0) AS DECIMAL(20,0)) AS average_amount,
  CAST(round(CAST(min(billing_amount) AS DECIMAL(38,10)), 0) AS DECIMAL(20,0)) AS minimum_amount,
  CAST(round(CAST(max(billing_amount) AS DECIMAL(38,10)), 0) AS DECIMAL(20,0)) AS maximum_amount
FROM admissions GROUP BY 1
"""


def discharge_status(adm: DataFrame) -> DataFrame:
    """A status message from the test result (case-insensitive); other results give null."""
    r = F.lower("test_results")
    status = (
        F.when(r == "inconclusive", STATUS_INCONCLUSIVE)
        .when(r == "normal", STATUS_NORMAL)
        .when(r == "abnormal", STATUS_ABNORMAL)
    )
    return adm.select(
        "admission_id", "name", "medical_condition", "test_results", status.alias("status"), "hospital", "doctor"
    )


DISCHARGE_STATUS_SQL = f"""
SELECT admission_id, name, medical_condition, test_results,
  CASE lower(test_results) WHEN 'inconclusive' THEN '{STATUS_INCONCLUSIVE}'
    WHEN 'normal' THEN '{STATUS_NORMAL}' WHEN 'abnormal' THEN '{STATUS_ABNORMAL}' END AS status,
  hospital, doctor
FROM admissions
"""


def blood_type_counts(adm: DataFrame) -> DataFrame:
    """Admissions per blood type."""
    return adm.groupBy("blood_type").agg(F.count("blood_type").alias("total_patient")).orderBy("blood_type")


BLOOD_TYPE_COUNTS_SQL = "SELECT blood_type, count(blood_type) AS total_patient FROM admissions GROUP BY 1"


def insurer_billing_total(adm: DataFrame) -> DataFrame:
    """Bill total per insurer, rounded to cents after summing."""
    return adm.groupBy("insurance_provider").agg(
        money(F.sum("billing_amount"), 2, precision=28).alias("total_amount")
    ).orderBy("insurance_provider")


INSURER_BILLING_TOTAL_SQL = """
SELECT insurance_provider, CAST(round(CAST(sum(billing_amount) AS DECIMAL(38,10)), 2) AS DECIMAL(28,2)) AS total_amount
FROM admissions GROUP BY 1
"""


# Text columns grouped the way a case- and accent-insensitive database collation groups them.
COLLATED_COLUMNS = ("name", "medical_condition", "hospital", "insurance_provider", "doctor", "medication",
                    "test_results", "admission_type", "gender", "blood_type")


def grouping_collated(adm: DataFrame, columns: Sequence[str] = COLLATED_COLUMNS,
                      collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Admission counts per text value, grouped ignoring case and accents.

    Uses Spark's collation support: grouping on a ``UNICODE_CI_AI`` value puts
    ``Normal``, ``normal`` and ``NORMAL`` (and ``é``/``e``) in one group. One row
    per (attribute, collated group): a representative spelling (the least raw
    value), the number of distinct raw spellings and the admissions.
    """
    frames = []
    for c in columns:
        g = adm.filter(F.col(c).isNotNull()).groupBy(F.collate(F.col(c), collation).alias("_g")).agg(
            F.min(F.col(c)).alias("value"),
            F.count_distinct(F.col(c)).alias("spellings"),
            F.count("*").alias("admissions"),
        )
        frames.append(g.select(F.lit(c).alias("attribute"), "value", "spellings", "admissions"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("attribute", F.col("admissions").desc(), "value")


# --------------------------------------------------------------------------- readmissions

READMISSION_DAYS = 30


def readmissions(adm: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Readmissions within ``days`` of a discharge, per hospital and condition of the discharging stay.

    A patient is a name (trimmed, any letter case) with an age. A stay with a
    discharge date counts as readmitted when another stay of the same patient
    (copies of a stay are one stay) was admitted 0 to ``days`` days after that
    discharge, at any hospital. Per hospital and condition: discharges,
    readmitted discharges, distinct patients readmitted and the rate in
    percent. Stays without name, age or discharge date are not counted.

    No per-patient window over stays and no self-join: admissions are counted
    per patient-day, discharge days are added to that timeline, and a range
    window sums the admissions in [discharge, discharge + ``days``]. A
    patient's timeline is bounded by the calendar, not by their number of
    stays, so a patient key holding a large share of the rows stays cheap.
    """
    s = adm.filter(F.col("name").isNotNull() & F.col("age").isNotNull()).dropDuplicates(["admission_id"]).select(
        F.lower(F.trim("name")).alias("_p"), "age", "hospital", "medical_condition",
        F.unix_date("date_of_admission").alias("_a"), F.unix_date("discharge_date").alias("_d"),
    )
    patient = ["_p", "age"]
    arrivals = s.filter(F.col("_a").isNotNull()).groupBy(*patient, F.col("_a").alias("_day")).agg(
        F.count("*").alias("_n")
    )
    # A discharging stay whose own admission falls in its window must not count itself.
    own = F.coalesce((F.col("_a") - F.col("_d")).between(0, days), F.lit(False))
    stays = s.filter(F.col("_d").isNotNull()).groupBy(
        *patient, F.col("_d").alias("_day"), own.alias("_self"), "hospital", "medical_condition"
    ).agg(F.count("*").alias("_stays"))
    probes = stays.select(*patient, "_day", F.lit(0).cast("long").alias("_n"))
    ahead = Window.partitionBy(*patient).orderBy("_day").rangeBetween(0, days)
    timeline = (
        arrivals.unionByName(probes).groupBy(*patient, "_day").agg(F.sum("_n").alias("_n"))
        .select(*patient, "_day", F.sum("_n").over(ahead).alias("_ahead"))
    )
    back = stays.join(timeline, [*patient, "_day"]).withColumn(
        "_re", (F.col("_ahead") - F.col("_self").cast("long")) > 0
    )
    out = back.groupBy("hospital", "medical_condition").agg(
        F.sum("_stays").alias("discharges"),
        F.coalesce(F.sum(F.when(F.col("_re"), F.col("_stays"))), F.lit(0)).alias("readmissions"),
        F.count_distinct(F.when(F.col("_re"), F.col("_p")), F.when(F.col("_re"), F.col("age")))
        .alias("readmitted_patients"),
    )
    rate = F.round(F.lit(100.0) * F.col("readmissions") / F.col("discharges"), 2)
    return out.withColumn("readmission_rate_pct", rate).orderBy(
        F.col("readmission_rate_pct").desc(), "hospital", "medical_condition"
    )


READMISSIONS_SQL = """
WITH a AS (
  SELECT row_number() OVER () AS rid, lower(trim(name)) AS p, age, date_of_admission AS adm,
    discharge_date AS dis, hospital, medical_condition
  FROM (SELECT DISTINCT ON (admission_id) * FROM admissions) WHERE name IS NOT NULL AND age IS NOT NULL
), f AS (
  SELECT s.p, s.age, s.hospital, s.medical_condition,
    EXISTS (SELECT 1 FROM a t WHERE t.p = s.p AND t.age = s.age AND t.rid <> s.rid
            AND date_diff('day', s.dis, t.adm) BETWEEN 0 AND 30) AS readmitted
  FROM a s WHERE s.dis IS NOT NULL
)
SELECT hospital, medical_condition, count(*) AS discharges,
  count(*) FILTER (WHERE readmitted) AS readmissions,
  count(DISTINCT CASE WHEN readmitted THEN p || '|' || CAST(age AS VARCHAR) END) AS readmitted_patients,
  round(100.0 * count(*) FILTER (WHERE readmitted) / count(*), 2) AS readmission_rate_pct
FROM f GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- workload


def long_stays(ward_stays: DataFrame, as_of: str = "2024-12-31", factor: int = 2) -> DataFrame:
    """Stays over ``factor`` times the exact 95th percentile of their condition, to review discharges that were missed.

    An open stay counts up to ``as_of`` but changes no percentile. Each condition is ranked over its different lengths
    with their counts, so memory grows with those and not with its stays; all comparisons are between
    whole numbers. Stays without a condition are one group. Copies of a stay count once.
    """
    known = F.col("medical_condition").isNotNull().alias("_known")
    stays = ward_stays.dropDuplicates(["stay_id"]).withColumns({
        "days": F.datediff(F.coalesce("discharged_on", F.lit(as_of).cast("date")), "admitted_on"),
        "_known": known, "_condition": F.coalesce("medical_condition", F.lit(""))})
    keys = ["_known", "_condition"]
    lengths = stays.filter("discharged_on IS NOT NULL AND days IS NOT NULL").groupBy(*keys, "days").agg(F.count("*").alias("_n"))
    each = Window.partitionBy(*keys)
    ranked = lengths.withColumns({
        "_upto": F.sum("_n").over(each.orderBy("days")), "_last": 95 * (F.sum("_n").over(each) - 1)})
    # Position 0.95 (n - 1) lies between two stays; hundredths of the second one's weight are left over.
    limits = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_upto") * 100 > F.col("_last") - F.col("_last") % 100, F.col("days"))).alias("_low"),
        F.min(F.when((F.col("_upto") - 1) * 100 >= F.col("_last") - F.col("_last") % 100 + F.sign(F.col("_last") % 100) * 100, F.col("days"))).alias("_high"),
        F.first(F.col("_last") % 100).alias("_rest"))
    hundredths = F.col("_low") * (100 - F.col("_rest")) + F.coalesce("_high", "_low") * F.col("_rest")
    limits = stored(limits.select(*keys, hundredths.alias("_p95")), "long_stay_limits")
    return join_small(stays, limits, keys).filter(F.col("days") * 100 > factor * F.col("_p95")).select(
        "stay_id", "hospital", "ward", "medical_condition", "admitted_on", "discharged_on", "days", (F.col("_p95") / 100).cast("double").alias("p95_days"))


LONG_STAYS_SQL = """
WITH s AS (
  SELECT *, CAST(date_diff('day', admitted_on, coalesce(discharged_on, DATE '2024-12-31')) AS INTEGER) AS days
  FROM (SELECT DISTINCT ON (stay_id) * FROM ward_stays)
), l AS (SELECT medical_condition, list(days ORDER BY days) AS d, 95 * (count(*) - 1) AS p FROM s WHERE discharged_on IS NOT NULL GROUP BY 1),
q AS (SELECT medical_condition, d[p // 100 + 1] * (100 - p % 100) + coalesce(d[p // 100 + 2], 0) * (p % 100) AS h FROM l)
SELECT s.stay_id, s.hospital, s.ward, s.medical_condition, s.admitted_on, s.discharged_on, s.days, h / 100 AS p95_days
FROM s JOIN q ON s.medical_condition IS NOT DISTINCT FROM q.medical_condition WHERE s.days * 100 > 2 * h
"""


def _patients(stays: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``stays`` with ``_patients``, how many people their group has; nulls are equal."""
    counts = stored(stays.groupBy(*groups).agg(F.count_distinct("_name").alias("_patients")), "patients_per_group")
    counts = counts.select(*[F.col(g).alias(f"_of_{g}") for g in groups], "_patients")
    same = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups]
    return stays.join(F.broadcast(counts) if is_small(counts) else counts, same).drop(*[f"_of_{g}" for g in groups])


def release_stays(adm: DataFrame, k: int = 5) -> DataFrame:
    """Stays for research in which age (by tens), gender and hospital never single out fewer than ``k`` patients.

    The hospital is withheld in smaller groups; stays that are still in a group of fewer than ``k`` then are left out.
    Patients are told apart by name, whatever its case and surrounding white space. The stays are stored
    without names and ids as a table in the work folder, which is returned. Copies of a stay count once.
    """
    name = F.lower(F.btrim("name", F.lit(" \t\n\x0b\f\r")))
    stays = adm.dropDuplicates(["admission_id"]).select(
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from"), "gender", "hospital", "medical_condition", "test_results",
        stay_days(adm).alias("stay_days"), name.alias("_name"))
    groups = ["age_from", "gender", "hospital"]
    withheld = _patients(stays, groups).withColumn("hospital", F.when(F.col("_patients") >= k, F.col("hospital"))).drop("_patients")
    kept = _patients(withheld, groups).filter(F.col("_patients") >= k)
    return stored(kept.select(*groups, "medical_condition", "test_results", "stay_days"), "released-stays")


RELEASE_STAYS_SQL = """
WITH s AS (
  SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_from, gender, hospital, medical_condition, test_results,
    CAST(date_diff('day', date_of_admission, discharge_date) AS INTEGER) AS stay_days, lower(trim(name, E' \t\n\x0b\f\r')) AS name
  FROM (SELECT DISTINCT ON (admission_id) * FROM admissions)
), g AS (SELECT age_from, gender, hospital FROM s GROUP BY ALL HAVING count(DISTINCT name) >= 5),
w AS (
  SELECT s.* REPLACE (CASE WHEN g.found THEN s.hospital END AS hospital) FROM s LEFT JOIN (SELECT *, true AS found FROM g) g
  ON s.age_from IS NOT DISTINCT FROM g.age_from AND s.gender IS NOT DISTINCT FROM g.gender AND s.hospital IS NOT DISTINCT FROM g.hospital
), k AS (SELECT age_from, gender, hospital FROM w GROUP BY ALL HAVING count(DISTINCT name) >= 5)
SELECT w.age_from, w.gender, w.hospital, medical_condition, test_results, stay_days FROM w JOIN k
ON w.age_from IS NOT DISTINCT FROM k.age_from AND w.gender IS NOT DISTINCT FROM k.gender AND w.hospital IS NOT DISTINCT FROM k.hospital
"""


def doctor_caseload(adm: DataFrame) -> DataFrame:
    """Stays per doctor and month of admission, with the exact median length of stay in days.

    Copies of a stay are one stay. The median counts distinct lengths, so its
    memory grows with them and not with a doctor's number of stays.
    """
    stays = adm.dropDuplicates(["admission_id"])
    return (
        stays.select("doctor", F.date_format("date_of_admission", "yyyy-MM").alias("year_month"), stay_days(adm).alias("_days"))
        .groupBy("doctor", "year_month")
        .agg(F.count("*").alias("admissions"), F.percentile("_days", 0.5).alias("median_stay_days"))
    )


DOCTOR_CASELOAD_SQL = """
SELECT doctor, strftime(date_of_admission, '%Y-%m') AS year_month, count(*) AS admissions,
  quantile_cont(date_diff('day', date_of_admission, discharge_date)::DOUBLE, 0.5) AS median_stay_days
FROM (SELECT DISTINCT ON (admission_id) * FROM admissions) GROUP BY 1, 2
"""


def bed_occupancy(adm: DataFrame) -> DataFrame:
    """Patients in each hospital on each night with at least one.

    Copies of a stay are one stay. Arrivals and departures are added up per
    hospital and day; the running sum then covers the days between two changes,
    so the work follows the calendar and not the length of the stays.
    """
    stays = adm.dropDuplicates(["admission_id"]).filter(F.col("discharge_date") > F.col("date_of_admission"))
    change = F.explode(F.array(
        F.struct(F.col("date_of_admission").alias("day"), F.lit(1).alias("by")),
        F.struct(F.col("discharge_date").alias("day"), F.lit(-1).alias("by"))))
    changes = stays.select("hospital", change.alias("_c")).groupBy("hospital", F.col("_c.day").alias("_from")).agg(F.sum("_c.by").alias("_by"))
    order = Window.partitionBy("hospital").orderBy("_from")
    spans = changes.select("hospital", "_from", F.lead("_from").over(order).alias("_to"), F.sum("_by").over(order).alias("patients"))
    return spans.filter(F.col("patients") > 0).select(
        "hospital", F.explode(F.sequence("_from", F.date_sub("_to", 1))).alias("day"), "patients")


BED_OCCUPANCY_SQL = """
SELECT hospital, CAST(d AS DATE) AS day, count(*) AS patients
FROM (SELECT DISTINCT ON (admission_id) * FROM admissions) a,
  LATERAL (SELECT unnest(generate_series(a.date_of_admission, a.discharge_date - 1, INTERVAL 1 DAY)) AS d)
WHERE discharge_date > date_of_admission GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- the SQL job

QUERIES = (
    ("health_record_count", record_count), ("health_max_age", max_age), ("health_average_age", average_age),
    ("health_age_counts", age_counts), ("health_busiest_ages", busiest_ages), ("health_age_ranking", age_ranking),
    ("health_condition_counts", condition_counts), ("health_medication_rank", medication_rank),
    ("health_insurer_counts", insurer_counts), ("health_hospital_counts", hospital_counts),
    ("health_billing_by_condition", billing_by_condition), ("health_hospital_billing", hospital_billing),
    ("health_patient_stays", patient_stays), ("health_normal_discharges", normal_discharges),
    ("health_blood_type_by_age", blood_type_by_age), ("health_universal_blood_counts", universal_blood_counts),
    ("health_blood_matches", blood_matches), ("health_admissions_in_years", admissions_in_years),
    ("health_insurer_billing_range", insurer_billing_range), ("health_discharge_status", discharge_status),
    ("health_blood_type_counts", blood_type_counts), ("health_insurer_billing_total", insurer_billing_total),
)


def describe_table(df: DataFrame) -> DataFrame:
    """Name, type and nullability of each column of ``df``, with the number of nulls that it holds."""
    names = df.columns
    counted = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(f.nullable).alias("nullable"), F.col(f"n{i}").alias("null_rows"))
        for i, f in enumerate(df.schema.fields)])
    return counted.select(F.explode(rows).alias("c")).select("c.*").orderBy("position").drop("position")


def admissions_report(adm: DataFrame, name_pattern: str = DEFAULT_NAME_PATTERN,
                      database: str = "healthcare", table: str = "healthcare", parallelism: int = REPORT_PARALLELISM,
                      out_dir: str | None = None) -> DataFrame:
    """Register admissions as ``database.table``, describe it and run the 22 queries on it.

    Every answer is kept as a table below ``out_dir`` (a new folder of the shared
    work folder unless given). Returns (report, rows): one row per query plus ``describe``.
    """
    from bizlens.sources.catalog import append_rows, create_table

    spark = adm.sparkSession
    full = create_table(spark, database, table, SCHEMAS["admissions"])
    append_rows(spark, full, adm, replace=True)
    stored = spark.table(full)
    tasks = {"describe": lambda: describe_table(stored)}
    for name, fn in QUERIES:
        tasks[name] = (lambda: blood_matches(stored, name_pattern)) if fn is blood_matches else (lambda fn=fn: fn(stored))
    return store_reports(spark, tasks, out_dir or work_dir(spark, f"admissions_report-{uuid4().hex}"), parallelism)


# --------------------------------------------------------------------------- jobs over a table folder


def health_long_stays(spark, tables_dir):
    return long_stays(read_table(spark, tables_dir, "ward_stays"))


def health_release_stays(spark, tables_dir):
    return release_stays(_adm(spark, tables_dir))


def _adm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "admissions")


def health_record_count(spark, tables_dir):
    return record_count(_adm(spark, tables_dir))


def health_max_age(spark, tables_dir):
    return max_age(_adm(spark, tables_dir))


def health_average_age(spark, tables_dir):
    return average_age(_adm(spark, tables_dir))


def health_age_counts(spark, tables_dir):
    return age_counts(_adm(spark, tables_dir))


def health_busiest_ages(spark, tables_dir):
    return busiest_ages(_adm(spark, tables_dir))


def health_age_ranking(spark, tables_dir):
    return age_ranking(_adm(spark, tables_dir))


def health_condition_counts(spark, tables_dir):
    return condition_counts(_adm(spark, tables_dir))


def health_medication_rank(spark, tables_dir):
    return medication_rank(_adm(spark, tables_dir))


def health_insurer_counts(spark, tables_dir):
    return insurer_counts(_adm(spark, tables_dir))


def health_hospital_counts(spark, tables_dir):
    return hospital_counts(_adm(spark, tables_dir))


def health_billing_by_condition(spark, tables_dir):
    return billing_by_condition(_adm(spark, tables_dir))


def health_hospital_billing(spark, tables_dir):
    return hospital_billing(_adm(spark, tables_dir))


def health_patient_stays(spark, tables_dir):
    return patient_stays(_adm(spark, tables_dir))


def health_normal_discharges(spark, tables_dir):
    return normal_discharges(_adm(spark, tables_dir))


def health_blood_type_by_age(spark, tables_dir):
    return blood_type_by_age(_adm(spark, tables_dir))


def health_universal_blood_counts(spark, tables_dir):
    return universal_blood_counts(_adm(spark, tables_dir))


def health_blood_matches(spark, tables_dir):
    return blood_matches(_adm(spark, tables_dir))


def health_ranked_blood_matches(spark, tables_dir):
    return ranked_blood_matches(_adm(spark, tables_dir))


def health_admissions_in_years(spark, tables_dir):
    return admissions_in_years(_adm(spark, tables_dir))


def health_insurer_billing_range(spark, tables_dir):
    return insurer_billing_range(_adm(spark, tables_dir))


def health_discharge_status(spark, tables_dir):
    return discharge_status(_adm(spark, tables_dir))


def health_blood_type_counts(spark, tables_dir):
    return blood_type_counts(_adm(spark, tables_dir))


def health_insurer_billing_total(spark, tables_dir):
    return insurer_billing_total(_adm(spark, tables_dir))


def health_grouping_collated(spark, tables_dir):
    return grouping_collated(_adm(spark, tables_dir))


def health_readmissions(spark, tables_dir):
    return readmissions(_adm(spark, tables_dir))


def health_admissions_report(spark, tables_dir):
    return admissions_report(_adm(spark, tables_dir))


def health_doctor_caseload(spark, tables_dir):
    return doctor_caseload(_adm(spark, tables_dir))


def health_bed_occupancy(spark, tables_dir):
    return bed_occupancy(_adm(spark, tables_dir))

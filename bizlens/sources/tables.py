"""Declared schemas of the twelve input tables and their Parquet reader.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder of
tables. Reading with a declared schema skips footer inference and fails fast
when a producer changes a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        ("row_id", _L), ("order_id", _S), ("order_date", _S), ("ship_date", _S),
        ("ship_mode", _S), ("customer_id", _S), ("customer_name", _S), ("segment", _S),
        ("state", _S), ("region", _S), ("product_id", _S), ("category", _S),
        ("sub_category", _S), ("product_name", _S), ("sales", T.DecimalType(18, 4)),
        ("quantity", _I), ("discount", T.DecimalType(4, 2)), ("profit", T.DecimalType(18, 4)),
        ("loaded_at", _TS),
    ),
    "ledger": _schema(
        ("txn_id", _L), ("txn_date", _D), ("account_name", _S), ("department", _S),
        ("txn_type", _S), ("category", _S), ("amount", T.DecimalType(18, 2)),
        ("currency", _S), ("approved_by", _S), ("posted_at", _TS),
    ),
    "purchases": _schema(
        ("txn_id", _L), ("customer_id", _L), ("age", _I), ("gender", _S), ("city", _S),
        ("annual_income", T.DecimalType(18, 2)), ("spending_score", _I),
        ("product_category", _S), ("purchase_amount", T.DecimalType(18, 2)),
        ("signup_date", _D), ("last_purchase_date", _D),
    ),
    "ward_stays": _schema(
        ("stay_id", _L), ("hospital", _S), ("ward", _S), ("medical_condition", _S), ("admitted_on", _D), ("discharged_on", _D),
    ),
    "admissions": _schema(
        ("admission_id", _L), ("name", _S), ("age", _I), ("gender", _S), ("blood_type", _S),
        ("medical_condition", _S), ("date_of_admission", _D), ("doctor", _S),
        ("hospital", _S), ("insurance_provider", _S), ("billing_amount", T.DoubleType()),
        ("room_number", _I), ("admission_type", _S), ("discharge_date", _D),
        ("medication", _S), ("test_results", _S),
    ),
    "departments": _schema(("department_id", _I), ("department_name", _S)),
    "students": _schema(("student_id", _L), ("name", _S), ("age", _I), ("department_id", _I)),
    "courses": _schema(("course_id", _L), ("course_name", _S), ("student_id", _L)),
    "plans": _schema(
        ("plan_id", _I), ("plan_name", _S), ("coverage_type", _S),
        ("premium", T.DecimalType(10, 0)),
    ),
    "members": _schema(
        ("member_id", _L), ("first_name", _S), ("last_name", _S), ("gender", _S),
        ("dob", _D), ("registered_on", _D),
    ),
    "enrollments": _schema(
        ("enrollment_id", _L), ("member_id", _L), ("plan_id", _I), ("enrolled_on", _D),
        ("status", _S), ("submitted_by", _S),
    ),
    "discrepancies": _schema(
        ("discrepancy_id", _L), ("enrollment_id", _L), ("issue_type", _S),
        ("reported_on", _D), ("resolved_on", _D), ("resolution_notes", _S),
    ),
    "audit_log": _schema(
        ("audit_id", _L), ("user_id", _S), ("action_type", _S), ("table_affected", _S),
        ("action_timestamp", T.TimestampNTZType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))

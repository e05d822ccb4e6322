"""CSV sources and the report sink."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.session import REPORT_PARALLELISM, run_parallel
from bizlens.sources.csv_records import SPLITTABLE, csv_records

# Text that spreadsheet exports write for a missing value.
NA_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    encoding: str = "UTF-8",
    na_tokens: Sequence[str] = NA_TOKENS,
    whole_files: bool = False,
) -> DataFrame:
    """Read a headed CSV file or folder.

    Quoted fields may hold doubled quotes (``""``) and line breaks. With a schema, many tasks share
    one file (:func:`~bizlens.sources.csv_records.csv_records`). Without one the types are inferred in a
    full extra pass and one task reads each file, as it does for encodings that cannot be cut at line
    breaks and with ``whole_files``; production loads pass a schema. A record that does not fit the
    columns stops the read instead of losing values. Missing-value tokens become null in string columns.
    """
    options = {"escape": '"', "mode": "FAILFAST"}
    if schema is not None and encoding.upper() in SPLITTABLE and not whole_files:
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
        records = csv_records(spark, path, encoding.upper())
        df = records.select(F.from_csv("record", columns, options).alias("row")).select("row.*")
    else:
        reader = spark.read.options(header=True, multiLine=True, encoding=encoding, **options)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        df = reader.csv(path)
    tokens = list(na_tokens)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType) and tokens:
            c = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(cols)


def read_csv_encoded(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                     schema: T.StructType | None = None) -> DataFrame:
    """Read a Latin-1 (or other single-byte) CSV export."""
    return read_csv(spark, path, schema=schema, encoding=encoding)


def _csv_ready(df: DataFrame) -> DataFrame:
    """CSV holds no arrays or structs: arrays become ``|``-joined text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), "|").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def write_report(df: DataFrame, path: str) -> int:
    """Write one report as a headed CSV folder, replacing earlier output.

    Returns the number of rows written. The report is persisted (memory, then
    disk) for the write, so the count reads the stored rows instead of
    computing the report twice. A session-level observation would count in
    the same pass, but once one has been used, model transforms in the same
    session fail to serialize their tasks, so it is avoided here.
    """
    ready = _csv_ready(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ready.write.mode("overwrite").option("header", True).csv(path)
        return ready.count()
    finally:
        ready.unpersist()


def write_reports(spark: SparkSession, reports: Mapping[str, DataFrame], out_dir: str,
                  parallelism: int = REPORT_PARALLELISM) -> DataFrame:
    """Write each report to ``out_dir/<name>`` (several at a time) and return (report, rows)."""
    base = out_dir.rstrip("/")
    tasks = {name: (lambda df=df, name=name: write_report(df, f"{base}/{name}")) for name, df in reports.items()}
    counts = run_parallel(tasks, parallelism)
    return spark.createDataFrame([(n, counts[n]) for n in reports], "report string, rows bigint")


def store_reports(spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], out_dir: str,
                  parallelism: int = REPORT_PARALLELISM) -> DataFrame:
    """Build each report, keep it as a table in ``out_dir/<name>`` and return (report, rows) as stored.

    Reports are built and written side by side. Read one back with
    ``spark.read.parquet(f"{out_dir}/{name}")``.
    """
    base = out_dir.rstrip("/")

    def keep(name: str) -> int:
        reports[name]().write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}").count()

    counts = run_parallel({name: (lambda name=name: keep(name)) for name in reports}, parallelism)
    return spark.createDataFrame([(n, counts[n]) for n in reports], "report string, rows bigint")

"""CSV files with line breaks inside quoted fields, each read by many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators.joins import join_small, stored

#: Encodings in which a line break is one byte of its own, so that files can be cut there.
SPLITTABLE = ("UTF-8", "ISO-8859-1")
#: A quoted field, once doubled quotes are gone.
QUOTED_FIELD = r'(^|,)"[^"]*"'


def _lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Lines with their ``file``, the ``part`` of it that a task reads, and ``odd`` where their quotes are odd in number."""
    value = F.col("value") if encoding == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), F.regexp_replace(value, "\r$", "").alias("value"),
    ).withColumn("odd", (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1)


def csv_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The records of headed CSV files as text, one column ``record``, without headers and blank lines.

    A line starts a record when an even number of quotes stands before it in its file. A first pass
    counts the quotes of every part of a file; the sum over earlier parts tells whether a part starts
    inside a field. Without line breaks in fields the lines are the records and stay where they are
    read, otherwise the lines of each record are brought together.

    Lines end in ``\\n`` or ``\\r\\n``. A file that ends inside a quoted field stops the read. So does a
    single quote within an unquoted field where lines would be joined by mistake.
    """
    lines = _lines(spark, path, encoding)
    counted = lines.groupBy("file", "part").agg(
        F.min(F.when(F.col("value") != "", F.col("line"))).alias("first"), F.count_if("odd").alias("odds"),
        F.max(F.when(F.col("odd"), F.col("line"))).alias("opener"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = F.min(F.when(F.col("first").isNotNull(), F.struct("part", "first"))).over(Window.partitionBy("file"))
    parts = stored(counted.select(
        "file", "part", "odds", first["first"].alias("header"), (F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2).alias("inside"),
        F.last("opener", ignorenulls=True).over(earlier).alias("opener")), "csv_parts")
    unclosed = parts.groupBy("file").agg(F.sum("odds").alias("odds")).where("odds % 2 = 1").first()
    if unclosed:
        raise ValueError(f"{unclosed['file']} ends inside a quoted field")
    lines = join_small(lines, parts.drop("odds"), ["file", "part"])
    if parts.where("odds > 0").isEmpty():
        return lines.where("line <> header and value <> ''").select(F.col("value").alias("record"))

    here = Window.partitionBy("file", "part").orderBy("line")
    before = F.coalesce(F.count_if("odd").over(here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("inside")
    lines = lines.withColumn("starts", before % 2 == 0)
    start = F.last(F.when(F.col("starts"), F.col("line")), ignorenulls=True).over(here.rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("start", F.coalesce(start, "opener")).where("start <> header")
    whole = lines.where("starts and not odd and value <> ''").select(F.col("value").alias("record"))
    joined = lines.where("odd or not starts").groupBy("file", "start").agg(
        F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines")).select(
        F.array_join("lines.value", "\n").alias("record"))
    outside = F.regexp_replace(F.replace("record", F.lit('""'), F.lit("")), QUOTED_FIELD, "")
    return whole.unionByName(joined.select(F.when(~F.contains(outside, F.lit("\n")), F.col("record")).otherwise(
        F.raise_error(F.concat(F.lit("Malformed CSV, a quote within an unquoted field: "), F.left("record", F.lit(200))))).alias("record")))

"""CSV files read by many tasks: the same rows as one task reads from the whole file."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from bizlens.sources.csv_records import csv_records
from bizlens.sources.files import read_csv

SCHEMA = "id int, note string, amount decimal(10,2)"


@pytest.fixture
def small_parts(spark):
    """Parts of about 700 bytes, so that records cross them, and no merging of small tasks."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("700", "1", "false")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def _write(path, rows, end="\n", encoding="utf-8"):
    with open(path, "w", newline="", encoding=encoding) as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(["id", "no\nte", "amount"])
        writer.writerows(rows)


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


@pytest.mark.parametrize("end, encoding", [("\n", "UTF-8"), ("\r\n", "ISO-8859-1")])
def test_records_cross_parts_of_a_file(spark, tmp_path, small_parts, end, encoding):
    rng = random.Random(4)
    pieces = ["plain", "é", ",", '"', '""', "\n", "\n\n", ' "a", ', '\n",\n"', " "]
    rows = [(i, "x" + "".join(rng.choices(pieces, k=rng.choice([0, 1, 6, 400 if i % 50 == 0 else 3]))), f"{i}.25") for i in range(600)]
    for name, some in (("a", rows[:400]), ("b", rows[400:])):
        _write(tmp_path / f"{name}.csv", some, end, encoding)
    read = read_csv(spark, str(tmp_path), _schema(spark), encoding)
    assert sorted((r.id, r.note, str(r.amount)) for r in read.collect()) == rows
    assert csv_records(spark, str(tmp_path), encoding).select(F.spark_partition_id()).distinct().count() > 2


def test_files_without_line_breaks_in_fields_stay_in_place(spark, tmp_path, small_parts):
    (tmp_path / "a.csv").write_text("\nid,note,amount\n" + "".join(f'{i},"a, ""b""",\n\n' for i in range(300)) + '300,5" by 6",1')
    read = read_csv(spark, str(tmp_path / "a.csv"), _schema(spark))
    whole = read_csv(spark, str(tmp_path / "a.csv"), _schema(spark), whole_files=True)
    assert sorted(map(tuple, read.collect()), key=lambda r: r[0]) == sorted(map(tuple, whole.collect()), key=lambda r: r[0])
    assert read.count() == 301 and "Window" not in read._jdf.queryExecution().toString()


def test_files_that_cannot_be_cut_stop_the_read(spark, tmp_path):
    (tmp_path / "open.csv").write_text('id,note,amount\n1,"never closed,2\n')
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        read_csv(spark, str(tmp_path / "open.csv"), _schema(spark))
    (tmp_path / "inch.csv").write_text('id,note,amount\n1,5" pipe,2\n2,6" pipe,3\n')
    with pytest.raises(Exception, match="quote within an unquoted field"):
        read_csv(spark, str(tmp_path / "inch.csv"), _schema(spark)).collect()
    assert read_csv(spark, str(tmp_path / "inch.csv"), _schema(spark), whole_files=True).count() == 2
    (tmp_path / "empty.csv").write_text("id,note,amount\n")
    assert read_csv(spark, str(tmp_path / "empty.csv"), _schema(spark)).count() == 0

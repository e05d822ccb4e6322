"""Prepare training text: five stages from raw documents to a weighted mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns
of ``docs``. :func:`run` writes the result of each stage to the session's work folder and hands it to
the next, so a lost executor never sends the work back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import read, stored
from bizlens.llm.decontamination import without_benchmark
from bizlens.llm.language import in_known_language
from bizlens.llm.lines import without_repeated_lines
from bizlens.llm.mixing import mixed_documents
from bizlens.llm.simhash import keep_one_per_group


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labels name; texts without letters go."""
    return in_known_language(docs)


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; those with nothing else go."""
    kept = without_repeated_lines(docs).where("removed_lines = 0 or text <> ''")
    return _measured(kept.select(*docs.columns))


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs, shingle_words=3, radius=2)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark(docs, read(spark, tables_dir, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources by weight: one row for each time a document, or a part of it, is taken."""
    return _measured(mixed_documents(docs))


STAGES = [
    ("language", known_language),
    ("repeated lines", new_lines),
    ("near duplicates", no_near_copies),
    ("benchmark", no_benchmark),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""Benchmark passages in training documents, found by spaced-seed hashes. DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import SPACE, join_measured, read, stored

#: Which words of a window count (1) and which are ignored (0). Each selects five of eight words, so one or
#: two changed words leave some window of the passage with an equal hash.
MASKS = ("11101001", "10110101")
#: Words compared around a hit, or the whole item when it is shorter, and the share that must be equal.
OVERLAP_WORDS = 20
OVERLAP = 0.8


def _words(text: str) -> Column:
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.split(trimmed, SPACE)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _seeds(words: Column, masks: Sequence[str]) -> Column:
    """Hashes of all windows: those of the first mask in order of position, then those of the next."""
    span = len(masks[0])

    def window(hashes: Column, k: int, mask: str):
        used = [o for o, bit in enumerate(mask) if bit == "1"]
        return lambda i: F.xxhash64(F.lit(k), *[F.get(hashes, i + o) for o in used])

    def of(hashes: Column) -> Column:
        last = F.size(hashes) - span
        each = [F.transform(F.sequence(F.lit(0), last), window(hashes, k, mask)) for k, mask in enumerate(masks)]
        return F.when(last >= 0, F.concat(*each)).otherwise(F.array().cast("array<long>"))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), of)


def seed_hits(docs: DataFrame, items: DataFrame, masks: Sequence[str] = MASKS) -> DataFrame:
    """``doc_id``, ``item_id``, ``shift`` and ``starts``: where a window of the document equals one of an item.

    ``shift`` is the document's position less the item's, ``starts`` holds the positions in the item.
    """
    span = len(masks[0])
    if any(len(m) != span for m in masks):
        raise ValueError("masks must have one length")

    def windows(df: DataFrame, key: str, at: str) -> DataFrame:
        words = _words("text")
        found = df.select(key, F.size(words).alias("n"), F.posexplode(_seeds(words, masks)).alias("i", "seed"))
        return found.select(key, "seed", (F.col("i") % (F.col("n") - span + 1)).alias(at))

    seeds = stored(windows(items, "item_id", "item_at"), "benchmark_seeds")
    hits = join_measured(windows(docs, "doc_id", "doc_at"), seeds, ["seed"], "inner")
    return hits.groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("starts"))


def contaminated(docs: DataFrame, items: DataFrame, masks: Sequence[str] = MASKS,
                 words: int = OVERLAP_WORDS, overlap: float = OVERLAP) -> DataFrame:
    """One row per document (``doc_id``) and benchmark item (``item_id``) whose passage it holds.

    Windows of the whole text join windows of the items by hash. Around every hit the next ``words``
    words of the item, or all of a shorter item, are compared with the document's in the same
    alignment; at least ``overlap`` of them must be equal, so changed words are tolerated.
    ``equal_words`` of ``compared_words`` tell the best such stretch. Upper and lower case are equal. Texts
    that are null, and documents or items shorter than a mask, match nothing; repeated rows count
    once. Only the id and ``text`` of either table are read.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    hits = stored(seed_hits(docs, items, masks), "seed_hits")
    documents = join_measured(docs, stored(hits.select("doc_id").distinct(), "hit_documents"), ["doc_id"], "left_semi", 32)
    item_words = stored(items.select("item_id", _words("text").alias("item_words")).distinct(), "item_words")
    aligned = join_measured(hits, item_words, ["item_id"], "inner", 2048)
    # The hits are grouped by document, so that each text is split into words and sent once.
    grouped = stored(aligned.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "starts", "item_words")).alias("hits")), "document_hits")
    found = join_measured(documents.select("doc_id", _words("text").alias("doc_words")), grouped, ["doc_id"], "inner", 4096)

    def best(hit: Column, doc_words: Column) -> Column:
        length = F.size(hit["item_words"])
        width = F.least(length, F.lit(words))
        equal = F.transform(hit["item_words"], lambda w, j: F.when(
            (j + hit["shift"] >= 0) & (F.get(doc_words, F.greatest(j + hit["shift"], F.lit(0))) == w), 1).otherwise(0))
        return _let(equal, lambda e: F.struct(
            hit["item_id"].alias("item_id"), width.alias("compared_words"),
            F.array_max(F.transform(hit["starts"], lambda s: F.aggregate(
                F.slice(e, F.least(s, length - width) + 1, width), F.lit(0), lambda a, x: a + x))).alias("equal_words")))

    rows = found.select("doc_id", F.explode(F.transform("hits", lambda h: best(h, F.col("doc_words")))).alias("x")).select("doc_id", "x.*")
    return rows.where(F.col("equal_words") >= overlap * F.col("compared_words")).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("equal_words", "compared_words")).alias("x")).select("doc_id", "item_id", "x.*")


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    found = stored(contaminated(docs, items).select("doc_id").distinct(), "contaminated")
    return join_measured(docs, found, ["doc_id"], "left_anti", 32)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))

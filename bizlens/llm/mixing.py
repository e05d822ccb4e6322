"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.common import SPACE, WORD, join_measured, read, stored
from bizlens.operators.keys import assign_keys

#: Words per block. Quotas are whole blocks, so a source's share is met to within a few of them.
BLOCK_WORDS = 16
#: No source is repeated more often.
MOST_REPEATS = 3
#: Documents of one source and shard, on average; a window runs over each such cell.
SHARD_ROWS = 10_000
BLANK = " \t\n\x0b\f\r"


def source_targets(sources: DataFrame, weights: Sequence[int], most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words to take of each source, to a stored table of ``source`` and ``source_size``.

    Sources in order of code point, null last, take ``weights`` in turn and share the total size by
    them. A target stops at ``most_repeats`` times its source's size; what it leaves is shared among
    the others by weight until none is above.
    """
    ranked = stored(assign_keys(sources, [F.col("source").asc_nulls_last()], start=0, out="rank").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))), "ranked_sources")
    most = F.col("source_size") * most_repeats
    total, unit = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:
        held = F.col("weight") * F.lit(unit) > most
        full, open_weight = ranked.agg(F.sum(F.when(held, most)), F.sum(F.when(~held, F.col("weight")))).first()
        now = (total - (full or 0)) / open_weight if open_weight else unit
        if now <= unit:
            break
        unit = now
    return ranked.select("source", "source_size", F.least(F.col("weight") * F.lit(unit), most.cast("double")).alias("target"))


def apportion(cells: DataFrame, blocks: int, keys: Sequence[str]) -> DataFrame:
    """Add ``quota``: ``blocks`` seats dealt to ``cells`` by the highest quotients share / (2 * seats + 1).

    ``share`` is a cell's part in blocks and ``most`` its limit. Rounding each share gives all seats but
    a few; the few are added by the highest next quotients or taken back by the lowest last ones.
    """
    cells = stored(cells.withColumn("quota", F.least(F.floor(F.col("share") + 0.5), "most").cast("long")), "rounded_shares")
    given, n = cells.agg(F.sum("quota"), F.count("*")).first()
    missing = blocks - (given or 0)
    if not missing or not n:
        return cells
    # Changing the divisor by enough to move all missing seats moves no cell by more than its part of them and one.
    reach = F.ceil(F.col("share") / max(blocks, 1) * (abs(missing) + n)) + 1
    if missing > 0:
        seats = F.sequence(F.col("quota") + 1, F.least(F.col("quota") + reach, "most"))
        seats = cells.where("quota < most").select(*keys, "share", F.explode(seats).alias("seat"))
    else:
        seats = F.sequence(F.greatest(F.col("quota") - reach, F.lit(0)) + 1, F.col("quota"))
        seats = cells.where("quota > 0").select(*keys, "share", F.explode(seats).alias("seat"))
    quotient = F.col("share") / (2 * F.col("seat") - 1)
    moved = seats.orderBy(quotient.desc() if missing > 0 else quotient.asc(), *keys).limit(abs(missing))
    moved = stored(moved.groupBy(*keys).agg(F.count("*").alias("moved")), "moved_seats")
    sign = 1 if missing > 0 else -1
    return join_measured(cells, moved, list(keys), "left").withColumn("quota", F.col("quota") + sign * F.coalesce("moved", F.lit(0))).drop("moved")


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 0, block_words: int = BLOCK_WORDS,
        most_repeats: int = MOST_REPEATS) -> DataFrame:
    """What a mix takes of each row: ``size``, ``source_size``, ``target``, ``taken`` and ``parts``.

    ``parts`` lists the word ranges [start, end) that the mix takes, one of them per repeat; ``taken`` is
    their sum. Each source's documents are dealt to shards by hash and lie in seeded order there, cut
    into blocks of ``block_words`` words. Blocks are apportioned to sources and shards by
    :func:`apportion`. A shard's quota takes all its blocks as often as it can, then a run of blocks
    from a seeded start. A null text has no words, a null source is a source, and repeated rows count
    each time. Reads ``doc_id``, ``text`` and ``source``.
    """
    sized = stored(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "document_sizes")
    # A null source joins like any other by its key.
    sized = sized.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    # Each source has shards by its own rows: in cells of a few words, whole blocks would leave much of a small one out.
    shards = stored(sized.groupBy("key").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards")), "source_shards")
    sized = join_measured(sized, shards, ["key"], "inner", 128).withColumns({
        "order": F.xxhash64(F.lit(seed), "doc_id", "size"), "shard": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.col("shards"))}).drop("shards")
    cells = stored(sized.groupBy("key", "source", "shard").agg(F.sum("size").alias("words")), "mix_cells")
    sources = stored(cells.groupBy("source").agg(F.sum("words").alias("source_size")), "mix_sources")
    targets = stored(source_targets(sources, weights, most_repeats).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"), "mix_targets")
    cells = join_measured(cells.drop("source"), targets, ["key"], "inner", 128)
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    cells = cells.withColumns({
        "share": F.coalesce(F.try_divide(F.col("target") * F.col("words"), F.col("source_size") * block_words), F.lit(0.0)),
        "most": F.floor(F.col("words") * most_repeats / block_words)})
    quotas = stored(apportion(cells, round(total / block_words), ["key", "shard"]), "mix_quotas")

    ordered = Window.partitionBy("key", "shard").orderBy("order", "doc_id", "size")
    start = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = join_measured(sized.withColumn("start", start), quotas, ["key", "shard"], "inner", 192)
    wanted = F.col("quota") * block_words
    rows = rows.withColumns({
        "times": F.coalesce(F.floor(F.try_divide(wanted, F.col("words"))), F.lit(0)),
        "more": F.coalesce(F.try_mod(wanted, F.col("words")), F.lit(0)),
        "run": F.pmod(F.xxhash64(F.lit(seed + 2), "key", "shard"), F.greatest(F.ceil(F.col("words") / block_words), F.lit(1))) * block_words})

    def within(shift: Column) -> Column:
        """The words of the document inside the run of blocks, which goes on at the shard's start."""
        low = F.greatest(F.col("run") - shift - F.col("start"), F.lit(0))
        high = F.least(F.col("run") + F.col("more") - shift - F.col("start"), F.col("size"))
        return F.struct(low.cast("long").alias("start"), high.cast("long").alias("end"))

    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")), F.col("times").cast("int"))
    parts = F.filter(F.concat(whole, F.array(within(F.lit(0)), within(F.col("words")))), lambda p: p["end"] > p["start"])
    return rows.withColumn("parts", parts).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["end"] - p["start"]).alias("taken"), "parts")


def words_between(text: Column, start: Column, end: Column, size: Column) -> Column:
    """The part of ``text`` that holds its words ``start`` to ``end`` (exclusive), white space between them kept."""
    text = F.btrim(text, F.lit(BLANK))
    tail = F.when(start > 0, F.get(F.split(text, SPACE, start.cast("int") + 1), start.cast("int"))).otherwise(text)
    count = (end - start).cast("int")
    rest = F.get(F.split(tail, SPACE, count + 1), count)
    return F.when(end < size, F.btrim(F.left(tail, F.length(tail) - F.length(rest)), F.lit(BLANK))).otherwise(tail)


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per repeat, ``text`` cut where a block ends inside it.

    Rows of which nothing is taken go. ``doc_id`` must tell rows apart for that; repeated rows are taken alike.
    """
    taken = mix(docs, weights, seed).where("taken > 0").dropDuplicates(["doc_id"]).select(
        "doc_id", F.col("size").alias("_size"), F.col("parts").alias("_parts"))
    rows = join_measured(docs, stored(taken, "mixed"), ["doc_id"], "inner", 160).withColumn("_part", F.explode("_parts"))
    text = words_between(F.col("text"), F.col("_part.start"), F.col("_part.end"), F.col("_size"))
    return rows.withColumn("text", text).select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    return mix(read(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")

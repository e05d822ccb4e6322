"""Fingerprints of documents that tell what two versions do not share: invertible Bloom lookup sketches. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import join_measured, stored, text_or_empty

#: A paragraph is a line; a longer line is cut at the ends of sentences, or where none comes for long, so that a change stays local.
PARAGRAPH = r"[^\n]{1,80}[^\n.!?]{0,80}[.!?]*"
#: A sketch has three tables of so many cells; every digest lies in one cell of each.
WIDTH = 8
CELLS = 3 * WIDTH
#: Rounds of peeling. A sketch that is not empty then is tried again as several, one for every ``LOAD`` digests.
ROUNDS = 8
LOAD = 8
MOST_PARTS = 64
#: The low bits of a digest follow from its others, which tells a digest from a sum of several.
CHECKED = 24
CHECK = (1 << CHECKED) - 1


# The functions below write SQL expressions. Each is built from large nested ones, which as text reach Spark in one piece.


def _once(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, computed once per row."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def _checked(digest: str) -> str:
    return f"(shiftleft(shiftrightunsigned({digest}, {CHECKED}), {CHECKED}) | (xxhash64(shiftrightunsigned({digest}, {CHECKED})) & {CHECK}))"


def paragraph_digests(text: str) -> Column:
    """The digests of all different paragraphs of ``text``; a null text has none."""
    return F.expr(f"""array_distinct(transform(regexp_extract_all(coalesce({text}, ''), r'{PARAGRAPH}', 0), p -> {_once("xxhash64(p)", "h", _checked("h"))}))""")


def _place(digest: str, salt: int) -> str:
    """One bit for each of the three cells of a digest; ``salt`` deals digests to other cells."""
    bits = " | ".join(f"shiftleft(1, cast(shiftrightunsigned(h, {3 * t}) & {WIDTH - 1} as int) + {WIDTH * t})" for t in range(3))
    return _once(f"xxhash64({digest}, {salt})", "h", bits)


def _sketch(digests: str, salt: int, less: str = "") -> str:
    """Number and sum (exclusive or) of the digests in each cell, minus those of the digests in ``less``."""
    sides = [f"transform({x}, d -> struct(d AS digest, {n} AS n, {_place('d', salt)} AS place))" for x, n in ((digests, 1), (less, -1)) if x]
    return _once(f"concat({', '.join(sides)})", "dealt", f"""transform(sequence(0, {CELLS - 1}), i -> aggregate(
        filter(dealt, d -> getbit(d.place, i) = 1), struct(0 AS n, 0L AS sum), (c, d) -> struct(c.n + d.n AS n, c.sum ^ d.digest AS sum)))""")


def fingerprint(digests: str) -> Column:
    """The sketch as text; equal texts have equal ones."""
    return F.expr(f"base64(unhex(array_join(transform({_sketch(digests, 0)}, c -> concat(lpad(hex(c.n & 65535), 4, '0'), lpad(hex(c.sum), 16, '0'))), '')))")


def _peeled(cells: str, salt: int) -> str:
    """``only_a`` and ``only_b``, how many digests of either side peel off a difference, and the ``cells`` left.

    A cell with one digest tells which it is; taking it out of its other cells leaves more such cells.
    """
    single = f"abs(c.n) = 1 AND c.sum = {_checked('c.sum')}"
    singles = f"array_distinct(transform(filter(state.cells, c -> {single}), c -> struct(c.sum AS digest, c.n AS n, {_place('c.sum', salt)} AS place)))"
    less = f"""transform(state.cells, (cell, i) -> aggregate(
        filter(singles, s -> getbit(s.place, i) = 1), cell, (c, s) -> struct(c.n - s.n AS n, c.sum ^ s.digest AS sum)))"""
    step = _once(singles, "singles", f"""if(size(singles) = 0, state, struct({less} AS cells,
        state.only_a + size(filter(singles, s -> s.n = 1)) AS only_a, state.only_b + size(filter(singles, s -> s.n = -1)) AS only_b))""")
    return f"aggregate(sequence(1, {ROUNDS}), struct({cells} AS cells, 0 AS only_a, 0 AS only_b), (state, _) -> {step})"


def differences(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``only_a`` and ``only_b``: how many digests only one of the lists ``a`` and ``b`` holds, by ``keys``, which tell pairs apart.

    The sketches of both lists are subtracted, which leaves what they do not share, and peeled. Where
    too much is left to peel, the lists are dealt over more sketches, and again those of them that fail. So the
    work follows the size of the lists, and a very long list becomes many rows. Nothing is estimated.
    """
    done, tries, left = None, 0, pairs.select(*keys, "a", "b")
    while True:
        peeled = left.select(*keys, "a", "b", F.expr(_peeled(_sketch("a", tries, less="b"), tries)).alias("x"))
        failed = F.expr("exists(x.cells, c -> c.n <> 0 OR c.sum <> 0)")
        tried = stored(peeled.withColumn("failed", failed).select(
            *keys, *[F.when(F.col("failed"), F.col(c)).alias(c) for c in "ab"], *[F.when(~F.col("failed"), F.col(f"x.{c}")).alias(c) for c in ("only_a", "only_b")]), "sketch_differences")
        solved = tried.where("a is null").select(*keys, "only_a", "only_b")
        done = solved if done is None else done.unionByName(solved)
        again = tried.where("a is not null")
        if again.isEmpty():
            return done.groupBy(*keys).agg(F.sum("only_a").alias("only_a"), F.sum("only_b").alias("only_b"))
        tries += 1
        parts = again.withColumn("parts", F.expr(f"least({MOST_PARTS}, greatest(2, ceil((size(a) + size(b)) / {LOAD})))"))
        left = parts.withColumn("part", F.expr("explode(sequence(0, parts - 1))")).select(
            *keys, *[F.expr(f"filter({c}, d -> pmod(xxhash64({-tries}, d), parts) = part)").alias(c) for c in "ab"])


def _likeness(differing: str, a: str, b: str) -> Column:
    """Share of the digests of ``a`` and ``b`` that are in both; 1 where neither has any."""
    return F.expr(f"if(size({a}) + size({b}) = 0, 1D, 1 - {differing} / (size({a}) + size({b})))")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited`` of every document, and how like they are.

    ``near_edited`` is the share of paragraphs that both versions hold, from 0 to 1. ``near_next`` is the same for ``next``,
    the :func:`paragraph_digests` of another document. ``n_chars`` is the length of ``text``, ``edited_sha256`` the digest of
    the whole edited text. Null texts are empty; texts without paragraphs are alike. Repeated rows and ids
    each come back; other columns are not read.
    """
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.length(text_or_empty("text")).cast("long").alias("n_chars"),
        F.sha2(text_or_empty("edited"), 256).alias("edited_sha256"), paragraph_digests("text").alias("text"),
        paragraph_digests("edited").alias("edited"), F.coalesce("next", F.array().cast("array<long>")).alias("next")), "paragraph_digests")
    pairs = rows.select("row", F.explode(F.array(*[F.struct(F.lit(c).alias("other"), F.col("text").alias("a"), F.col(c).alias("b")) for c in ("edited", "next")])).alias("x"))
    apart = differences(pairs.select("row", "x.*"), ["row", "other"])
    counts = apart.groupBy("row").agg(*[F.sum(F.when(F.col("other") == c, F.col("only_a") + F.col("only_b"))).alias(f"_{c}") for c in ("edited", "next")])
    found = join_measured(rows, stored(counts, "version_differences"), ["row"], "inner")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"),
        *[_likeness(f"_{c}", "text", c).alias(f"near_{c}") for c in ("edited", "next")])

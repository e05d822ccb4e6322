"""Credentials in texts: strong patterns alone, weak ones only next to parts that complete them."""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import read
from bizlens.session import ship_to_executors

#: Patterns that count on their own. Kinds are listed in the order that breaks ties of position.
KEYWORDS = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
STRONG = ("assign", "access", "hex")

#: Weak parts: an account name, a random-looking string, an address. Alone each is ordinary text.
IDENTITY = re.compile(
    r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII | re.IGNORECASE)
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ENDPOINT = re.compile(r"""\b(?:https?|ftp|ssh|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""")
WEAK = ("identity", "random", "endpoint")

#: Parts belong to one scope when at most this many characters lie between them.
REACH = 200

SPAN = "array<struct<kind:string,start:int,end:int>>"


class _Intervals:
    """Non-overlapping spans of one document in order, asked whether any lies within reach of another span."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.spans = sorted(spans)
        self.ends = [e for _, e in self.spans]

    def near(self, start: int, end: int, reach: int) -> bool:
        i = bisect_left(self.ends, start - reach)
        return i < len(self.spans) and self.spans[i][0] <= end + reach


def secret_spans(text: str | None, reach: int = REACH) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points of the whole text, by start and then by kind."""
    text = text or ""
    lower = text.lower()
    strong: dict[str, list[tuple[int, int]]] = {"assign": [], "access": [], "hex": []}
    if any(word in lower for word in KEYWORDS):
        strong["assign"] = [m.span() for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        strong["access"] = [m.span() for m in ACCESS.finditer(text)]
    strong["hex"] = [m.span() for m in HEX.finditer(text)]
    found = [(kind, s, e) for kind in STRONG for s, e in strong[kind]]

    names = [m.span() for m in IDENTITY.finditer(text)] if re.search("user|login|account|client", lower) else []
    identities = names + strong["access"]
    if identities:
        taken = _Intervals(_merged(strong["assign"] + strong["hex"] + identities))
        endpoints = [m.span() for m in ENDPOINT.finditer(text)] if "://" in text else []
        inside = _Intervals(endpoints)
        randoms = [m.span() for m in RANDOM.finditer(text) if _looks_random(m[0])]
        randoms = [x for x in randoms if not taken.near(x[0] + 1, x[1] - 1, 0) and not inside.near(x[0] + 1, x[1] - 1, 0)]
        by_identity = _Intervals(_merged(identities))
        randoms = [x for x in randoms if by_identity.near(*x, reach)]
        by_secret = _Intervals(_merged(strong["assign"] + strong["hex"] + randoms))
        found += [("identity", *x) for x in names if by_secret.near(*x, reach)]
        found += [("random", *x) for x in randoms]
        found += [("endpoint", *x) for x in endpoints if by_identity.near(*x, reach) and by_secret.near(*x, reach)]
    order = {kind: i for i, kind in enumerate(STRONG + WEAK)}
    return sorted(found, key=lambda x: (x[1], order[x[0]]))


def _looks_random(word: str) -> bool:
    return any(c.isdigit() for c in word) and any(c.isupper() for c in word) and any(c.islower() for c in word)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans with overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def with_secret_spans(docs: DataFrame, text: str = "text", out: str = "spans", reach: int = REACH) -> DataFrame:
    """``docs`` with ``out``: every credential span of the whole text.

    Strong spans always count. Weak ones join by position: a random-looking string counts within
    ``reach`` characters of an identity, an account name near a secret, an address near both. A null
    text is empty and has no spans; repeated rows get equal spans; a column named ``out`` is replaced.
    """
    ship_to_executors(docs.sparkSession)

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t, reach)] for t in texts], dtype=object)

    return docs.withColumn(out, spans(F.col(text).cast("string")))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential counts and spans of every document; the digest covers the strong spans."""
    found = with_secret_spans(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda x: x["kind"].isin(*STRONG))
    return found.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in STRONG],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )

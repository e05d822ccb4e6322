"""Web archives in WARC format: writing, reading back, and a merged index of captures."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import join_measured, read, stored
from bizlens.session import ship_to_executors, work_dir

CRLF = "\r\n"
BREAK = CRLF + CRLF
#: Shorter payloads are always written in full.
LEAST_SHARED_BYTES = 100
#: Index entries merged by one task.
MERGE_ROWS = 500_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _boundary(archive: str) -> str:
    """The first lines of every record of one archive. No payload holds them: the archive's id is random."""
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive}>{CRLF}"


def write_archive(pages: DataFrame, path: str, archive: str) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``, ``captured``) to files in ``path``.

    The payload is the html in UTF-8 behind its HTTP header; null is empty. Of equal payloads of at
    least ``LEAST_SHARED_BYTES`` the smallest ``page_id`` holds the payload, the others are revisits
    that name it. Files are plain concatenated records, as the format asks, so any WARC reader takes them.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "captured", payload.alias("payload")).withColumns({
        "n": F.octet_length("payload"), "payload_digest": F.sha2(F.col("payload").cast("binary"), 256)})
    shared = stored(
        rows.where(F.col("n") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "shared_payloads")
    rows = join_measured(rows, shared, ["payload_digest"], "left", 128)
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False))

    def line(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v.cast("string") for v in value], F.lit(CRLF))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"), line("Content-Length", F.col("n")), F.lit(CRLF))
    record = F.concat(
        F.lit(_boundary(archive)),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", f"<urn:page:{archive}:", F.coalesce(F.col("page_id").cast("string"), F.lit("")), ">"),
        # White space in an address would break the header; it is percent-encoded.
        line("WARC-Target-URI", F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n\t\x00]", ""), " ", "%20")),
        line("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", "sha256:", F.col("payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", IDENTICAL), line("WARC-Refers-To", f"<urn:page:{archive}:", F.col("first_id"), ">"))).otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}"),
        line("Content-Length", F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n"))),
        F.lit(CRLF), http, F.when(revisit, "").otherwise(F.col("payload")),
    )
    about = f"software: bizlens{CRLF}format: WARC File Format 1.1"
    info = spark.range(1).select(F.lit(
        f"WARC/1.1{CRLF}WARC-Type: warcinfo{CRLF}WARC-Record-ID: <urn:uuid:{archive}>{CRLF}WARC-Date: 1970-01-01T00:00:00Z{CRLF}"
        f"Content-Type: application/warc-fields{CRLF}Content-Length: {len(about)}{BREAK}{about}").alias("value"))
    rows.select(record.alias("value")).unionByName(info).write.option("lineSep", BREAK).text(path)


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``url``, ``captured``, type, payload, and its size and digest.

    The payload of a response is measured and hashed anew from what the file holds; a revisit has no
    payload and takes both from its header.
    """
    text = spark.read.option("lineSep", _boundary(archive)).text(path).where(F.col("value").startswith("WARC-Type: re"))
    head = F.substring_index("value", BREAK, 1)
    rows = text.withColumn("head", head).withColumn(
        "rest", F.expr(f"substring(value, length(head) + {len(BREAK) + 1}, length(value) - length(head) - {2 * len(BREAK)})"))
    rows = rows.withColumn("http", F.substring_index("rest", BREAK, 1)).withColumn(
        "payload", F.expr(f"substring(rest, length(http) + {len(BREAK) + 1})"))

    def header(name: str, pattern: str, of: str = "head") -> Column:
        found = F.regexp_extract(of, f"(?m)^{name}: {pattern}\\r?$", 1)
        return F.when(found != "", found)

    kind = header("WARC-Type", "(.*?)")
    full = kind == "response"
    return rows.select(
        header("WARC-Record-ID", r"<urn:page:[^:]*:(-?\d*)>").cast("long").alias("page_id"),
        F.coalesce(header("WARC-Target-URI", "(.*?)"), F.lit("")).alias("url"),
        F.to_timestamp(header("WARC-Date", "(.*?)"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        kind.alias("record_type"),
        header("WARC-Refers-To", r"<urn:page:[^:]*:(-?\d+)>").cast("long").alias("refers_to"),
        F.when(full, F.octet_length("payload")).otherwise(header("Content-Length", r"(\d+)", "http")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2(F.col("payload").cast("binary"), 256)).otherwise(header("WARC-Payload-Digest", "sha256:(.*?)")).alias("payload_digest"),
        "payload",
    )


def url_key(url: str = "url") -> Column:
    """Sort key of an address: host from its last part to its first, then the path, all lower case."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), r"^www\d*\.", "")
    path = F.lower(F.regexp_replace(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*([^#]*)", 1), "^$", "/"))
    return F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), path)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next winner takes one path of matches."""

    def __init__(self, keys: list, runs: list[tuple[int, int]]):
        self.keys, self.at, self.ends = keys, [s for s, _ in runs], [e for _, e in runs]
        self.k = k = len(runs)
        self.loser = [-1] * k
        winner = [0] * k + list(range(k))
        for node in range(k - 1, 0, -1):
            a, b = winner[2 * node], winner[2 * node + 1]
            winner[node], self.loser[node] = (b, a) if self._before(b, a) else (a, b)
        self.winner = winner[1] if k > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` has a row left and it comes before the next one of run ``b``."""
        if self.at[a] == self.ends[a]:
            return False
        if self.at[b] == self.ends[b]:
            return True
        return (self.keys[self.at[a]], a) < (self.keys[self.at[b]], b)

    def __iter__(self) -> Iterator[int]:
        """Positions of all rows in merged order."""
        for _ in range(sum(e - s for s, e in zip(self.at, self.ends))):
            run = self.winner
            yield self.at[run]
            self.at[run] += 1
            node = (run + self.k) // 2
            while node:
                if self._before(self.loser[node], run):
                    run, self.loser[node] = self.loser[node], run
                node //= 2
            self.winner = run


def merge_captures(captures: DataFrame) -> DataFrame:
    """The rows of ``captures`` in global order of ``url_key``, ``captured`` and ``page_id``.

    Every partition is first sorted into a run and stored. Each merging task then takes one range of
    keys out of all runs, ``MERGE_ROWS`` rows on average, and merges them with a loser tree. Captures
    of one address may span tasks, since time and page take part in the ranges. Null keys come first;
    repeated rows all stay.
    """
    order = ["url_key", "captured", "page_id"]
    runs = stored(captures.sortWithinPartitions(*order), "capture_runs")
    spark = captures.sparkSession
    ship_to_executors(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // MERGE_ROWS))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        keys = [tuple((x is not None, x) for x in row) for row in zip(*(table.column(c).to_pylist() for c in order))]
        starts = [0, *[i for i in range(1, len(keys)) if keys[i] < keys[i - 1]], len(keys)]
        tree = LoserTree(keys, list(zip(starts, starts[1:])))
        yield from table.take(pa.array(tree, pa.int64())).to_batches(max_chunksize=10_000)

    return runs.repartitionByRange(parts, *order).mapInArrow(merge, runs.schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and return its index, ordered by address and time.

    The pages carry no capture time; their ids, taken as seconds, stand in for it. Ids beyond 32 bits start over.
    """
    archive = str(uuid.uuid4())
    path = work_dir(spark, f"archive-{archive}")
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html", F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(1 << 32))).alias("captured"))
    write_archive(pages, path, archive)
    records = read_archive(spark, path, archive).drop("payload").withColumn("url_key", url_key())
    return merge_captures(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")

"""Write web pages as WARC archives, and read archives back as one row for each capture.

A capture is a request, the response to it (or a "revisit", where an equal page was
stored before) and metadata about both. Archives hold them as records of their own that
name each other in ``WARC-Concurrent-To``; :func:`captures` joins them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n\r\n"
VERSION = "WARC/1.1"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter pages are stored again: a revisit would not be smaller.
LEAST_REVISITED = 100
REVISIT_PARTS = 32
HTML = "text/html; charset=utf-8"

RECORD = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_STRINGS = ("record_id", "type", "target_uri", "date", "concurrent_to", "refers_to", "payload_digest")
_ARROW = pa.schema(
    [(n, pa.list_(pa.string()) if n == "concurrent_to" else pa.string()) for n in _STRINGS]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _record_id(kind: str, key: Column) -> Column:
    """A record's name, which follows from what it holds: writing a page again gives the same one."""
    digest = F.md5(F.concat(F.lit(kind), key))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record as text; headers that are null are left out."""
    headers = headers | {"Content-Length": F.octet_length(block).cast("string")}
    lines = (F.concat(F.lit(f"\r\n{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers.items())
    return F.concat(F.lit(VERSION), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(BREAK), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Store ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives in the new folder ``folder``.

    Of pages with equal ``html`` of at least 100 bytes, that with the least ``page_id``
    is stored and the others refer to it. A null ``html`` is empty; a null ``page_id`` or
    ``url`` is left out. White space in a ``url`` is written as ``%XX``. Rows that repeat whole are one capture.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    told = (F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in ("page_id", "url"))
    rows = rows.withColumn("key", F.concat_ws(" ", "digest", *told))
    same = (
        rows.where(F.octet_length("html") >= LEAST_REVISITED)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "key")).alias("stored"),
            (F.min("key") != F.max("key")).alias("repeats"),
        )
        .where("repeats")
        .select("digest", F.col("stored.key").alias("stored_key"))
    )
    rows = rows.join(same, "digest", "left")
    again = F.coalesce(F.col("stored_key") != F.col("key"), F.lit(False))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    uri = F.col("url")
    for space in " \t\r\n":
        uri = F.replace(uri, F.lit(space), F.lit(f"%{ord(space):02X}"))
    common = {"WARC-Target-URI": uri, "WARC-Date": date}
    response_id = _record_id("response", F.col("key"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: {HTML}\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(BREAK))
    path = F.regexp_replace(uri, "^[^:/?#]+://[^/?#]*|#.*$", "")
    host = F.regexp_extract(uri, "^[^:/?#]+://([^/?#]*)", 1)
    request = F.concat(
        F.lit("GET "), F.when(F.coalesce(path, F.lit("")) == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(host, F.lit("")), F.lit(BREAK)
    )
    about = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit(""))
    records = (
        _record(
            {
                "WARC-Type": "request",
                "WARC-Record-ID": _record_id("request", F.col("key")),
                "WARC-Concurrent-To": response_id,
                "Content-Type": "application/http; msgtype=request",
            }
            | common,
            request,
        ),
        _record(
            {
                "WARC-Type": F.when(again, "revisit").otherwise("response"),
                "WARC-Record-ID": response_id,
                "WARC-Refers-To": F.when(again, _record_id("response", F.col("stored_key"))),
                "WARC-Profile": F.when(again, REVISIT),
                "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
                "Content-Type": "application/http; msgtype=response",
            }
            | common,
            F.concat(http, F.when(again, "").otherwise(F.col("html"))),
        ),
        _record(
            {
                "WARC-Type": "metadata",
                "WARC-Record-ID": _record_id("metadata", F.col("key")),
                "WARC-Concurrent-To": response_id,
                "Content-Type": "application/warc-fields",
            }
            | common,
            about,
        ),
    )
    # Spark writes a break after each row, which also ends the last record in it.
    rows.select(F.concat_ws(BREAK, *records)).write.text(folder, compression="gzip", lineSep=BREAK)


def _fields(head: bytes) -> dict[str, list[str]]:
    """Header lines by lower-case name; a line that begins with white space goes on with the one before."""
    found: dict[str, list[str]] = {}
    last = None
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and last:
            found[last][-1] += " " + line.strip()
            continue
        name, _, value = line.partition(":")
        last = name.strip().lower()
        found.setdefault(last, []).append(value.strip())
    return found


def _parsed(head: bytes, block: bytes) -> tuple:
    """A record as a row of RECORD."""
    fields = _fields(head)
    one = {name: values[0] for name, values in fields.items()}
    payload, digest, length = block, one.get("warc-payload-digest", "").removeprefix("sha256:") or None, None
    if one.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(BREAK.encode())
        length = _fields(http).get("content-length", [None])[0]
    if one.get("warc-type") == "revisit":
        # The page itself is elsewhere; the headers still tell its length.
        length = int(length) if length and length.isdigit() else None
        payload = None
    else:
        length, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (
        one.get("warc-record-id"),
        one.get("warc-type"),
        one.get("warc-target-uri"),
        one.get("warc-date"),
        fields.get("warc-concurrent-to", []),
        one.get("warc-refers-to"),
        digest,
        length,
        payload,
    )


class _Splitter:
    """Cuts a stream of bytes into records by their stated lengths."""

    def __init__(self) -> None:
        self.waiting: list[bytes] = []
        self.size = 0
        self.needed = 0
        self.head: bytes | None = None

    def feed(self, data: bytes) -> Iterator[tuple[bytes, bytes]]:
        self.waiting.append(data)
        self.size += len(data)
        while self.size >= max(self.needed, 1):
            held = b"".join(self.waiting)
            if self.head is None:
                held = held.lstrip(b"\r\n")
                head, found, held = held.partition(BREAK.encode())
                if not found:
                    self.waiting, self.size = [head], len(head)
                    return
                if not head.startswith(b"WARC/"):
                    raise ValueError(f"not a WARC record: {head[:80]!r}")
                self.head, self.needed = head, int(_fields(head)["content-length"][0])
            else:
                yield self.head, held[: self.needed]
                held, self.head, self.needed = held[self.needed :], None, 0
            self.waiting, self.size = [held], len(held)


def _record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    splitter, held, size = _Splitter(), [], 0
    for batch in batches:
        for piece in batch.column(0):
            for head, block in splitter.feed(piece.as_py() + BREAK.encode()):
                held.append(_parsed(head, block))
                size += len(block) + 500
                if size > 1 << 24:
                    yield batch_of(held)
                    held, size = [], 0
    if splitter.head is not None or b"".join(splitter.waiting).strip():
        raise ValueError("an archive ends within a record")
    if held:
        yield batch_of(held)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzipped archives in ``folder``, with the columns of RECORD.

    Files are read by Spark, one task each, and cut into records on the way, so a task
    holds one record at a time. ``payload``: for HTTP messages what follows their headers,
    else the whole block; null for revisits. ``payload_digest``: SHA-256 of the payload
    as hex; for revisits as their header has it.
    """
    pieces = spark.read.text(folder, lineSep=BREAK).select(F.col("value").cast("binary"))
    return pieces.mapInArrow(_record_rows, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row for each capture: ``capture_id``, and ``response``, ``request`` and ``metadata`` as structs.

    A request or metadata record belongs to the response or revisit that it names as
    concurrent, or that names it. Where it's missing, its struct is null. A record that is
    stored twice counts once; of several requests (or metadata records) of one capture,
    that with the least id is taken. Records of other kinds, and those that belong to no
    response, are left out.
    """
    content = [c for c in records.columns if c != "concurrent_to"]
    answers = records.where(F.col("type").isin("response", "revisit"))
    found = answers.select(F.col("record_id").alias("capture_id"), F.struct(*content).alias("response"))
    found = found.dropDuplicates(["capture_id"])
    named = answers.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("named_by"))
    for kind in ("request", "metadata"):
        own = records.where(F.col("type") == kind)
        naming = own.select(F.explode("concurrent_to").alias("capture_id"), F.struct(*content).alias(kind))
        told = own.join(named, "record_id").select(F.col("named_by").alias("capture_id"), F.struct(*content).alias(kind))
        both = naming.unionByName(told)
        first = both.groupBy("capture_id").agg(F.min_by(kind, F.col(kind)["record_id"]).alias(kind))
        found = found.join(first, "capture_id", "left")
    return found


def page_report(captured: DataFrame) -> DataFrame:
    """Which page each capture holds, its length and checksum, and the page that a revisit refers to.

    Takes the result of :func:`captures` on archives of :func:`write_archives`.
    """
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), "^page-id: ([^\r]*)", 1)
    pages = captured.select(
        "capture_id",
        F.when(page != "", page).try_cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.col("response.refers_to").alias("refers_to_id"),
    )
    # A page may have any number of revisits, so each meets them in several parts.
    part = F.pmod(F.xxhash64("capture_id"), F.lit(REVISIT_PARTS)).cast("int").alias("part")
    revisits = pages.where("record_type = 'revisit'").select("*", part)
    referred = revisits.select(F.col("refers_to_id").alias("capture_id")).distinct()
    known = pages.join(referred, "capture_id", "left_semi").select(
        F.col("capture_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        F.explode(F.sequence(F.lit(0), F.lit(REVISIT_PARTS - 1))).alias("part"),
    )
    found = revisits.join(known, ["refers_to_id", "part"], "left").drop("part")
    others = pages.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    return others.unionByName(found).drop("refers_to_id", "capture_id")

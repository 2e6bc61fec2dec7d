"""WARC archives: what is written is read back, and foreign archives are understood."""

import gzip
import hashlib

import pytest

from agora.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, key string"


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: line breaks where records are cut, copies, empty, null and one very long."""
    page = "<p>" + "same page " * 20 + "</p>"
    tricky = ["\r\n\r\n", "x\r\n\r\n", "\r\n", "a\r\r\n\r\n\r\nb", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 9, "\r\n\r" * 99, "é\0ü"]
    rows = [(k, f"https://a.example/{k}?q=a b", html) for k, html in enumerate(tricky)]
    rows += [(k, f"https://b.example/{k}#top", page) for k in range(20, 40)] + [(None, None, page), (None, "no uri\r\nX: 1", "")]
    rows += [(50, "https://c.example", None), (51, None, "short"), (52, "https://c.example", "short"), (53, None, "word " * 400_000)]
    return rows + [rows[7], rows[7], (20, "https://other.example", page)]


def test_archives_are_read_back_as_written(spark, pages, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(*p, "x", "y") for p in pages], SCHEMA).repartition(5), folder)
    captured = warc.captures(warc.read_records(spark, folder)).cache()
    got = {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in warc.page_report(captured).collect()}
    want, seen = set(), set()
    for page_id, _, html in sorted(set(pages), key=lambda p: (p[0] is None, p[0] or 0)):
        body = (html or "").encode()
        again = len(body) >= 100 and body in seen
        seen.add(body)
        want.add((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", 20 if again else None))
    assert got == want
    assert captured.count() == len(set(pages))
    assert captured.where("request is null or metadata is null").count() == 0
    texts = captured.select("response.target_uri", "response.payload", "response.type").collect()
    whole = {bytes(r["payload"]) for r in texts if r["type"] == "response"}
    assert whole == {(p[2] or "").encode() for p in pages}
    assert "no%20uri%0D%0AX:%201" in {r["target_uri"] for r in texts}


def test_foreign_archives(spark, tmp_path):
    """One gzip member for each record, folded headers, and a request named by its response."""

    def record(kind, name, block, *more):
        head = [f"warc-type:{kind}", f"WARC-Record-ID: <{name}>", *more, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(["WARC/1.0", *head]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http"
    data = [
        record("warcinfo", "i", b"software: made up\r\n"),
        record("request", "q", b"GET / HTTP/1.0\r\n\r\n", http),
        record("response", "r", b"HTTP/1.0 200 OK\r\nA: b\r\n\r\nbody\r\n\r\n", http, "WARC-Concurrent-To: <q>", "WARC-Target-URI: http://a.example/", "  next"),
        record("response", "alone", b"", http),
        record("metadata", "m", b"", "WARC-Concurrent-To: <r>"),
        record("metadata", "lost", b"k: v", "WARC-Concurrent-To: <nowhere>"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(data))
    rows = {r["capture_id"]: r for r in warc.captures(warc.read_records(spark, str(tmp_path))).collect()}
    assert set(rows) == {"<r>", "<alone>"}
    assert rows["<alone>"]["request"] is None and rows["<alone>"]["response"]["payload_bytes"] == 0
    found = rows["<r>"]
    assert (found["request"]["record_id"], found["metadata"]["record_id"]) == ("<q>", "<m>")
    assert bytes(found["response"]["payload"]) == b"body\r\n\r\n"
    assert found["response"]["target_uri"] == "http://a.example/ next"


def test_cut_archives_are_reported(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.0\r\nContent-Length: 99\r\n\r\nshort"))
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_records(spark, str(tmp_path)).count()


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert warc.page_report(warc.captures(warc.read_records(spark, folder))).count() == 0

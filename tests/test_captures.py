"""Captures of HTTP responses. All records are made up for the tests."""

import datetime as dt
import gzip
import hashlib
import tempfile
import zlib

from scanmart.config import use_utc
from scanmart.sinks import SnapshotStore
from scanmart.sources import captures

PAGE = b"<p>Some page</p>" * 20


def record(http, kind="response", extra=b""):
    head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Target-URI: https://x.example/\r\nWARC-Date: 2024-01-02T03:04:05Z\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + extra + b"\r\n\r\n"


def chunked(data, size=7):
    parts = [data[i: i + size] for i in range(0, len(data), size)] + [b""]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts)


def response(body, *fields, code=200):
    return "\r\n".join((f"HTTP/1.1 {code} Said", *fields)).encode() + b"\r\n\r\n" + body


def test_index_of_decoded_bodies(spark):
    use_utc(spark)
    deflated, zipped = zlib.compress(PAGE), gzip.compress(PAGE)
    cases = [
        (response(PAGE, "Content-Type:  Text/HTML ; charset=x"), 200, "text/html", PAGE),
        (response(zipped, "content-encoding: GZIP"), 200, None, PAGE),
        (response(chunked(deflated), "Content-Encoding: deflate", "Transfer-Encoding: chunked"), 200, None, PAGE),
        (response(chunked(PAGE)[:-9], "Transfer-Encoding: chunked"), 200, None, None),
        (response(zipped[:-9], "Content-Encoding: gzip"), 200, None, None),
        (response(b"???", "Content-Encoding: br"), 200, None, None),
        (response(b"", "Content-Encoding: gzip", "Content-Type:", code=301), 301, None, b""),
        (response(chunked(b""), "Content-Encoding: br", "Transfer-Encoding: chunked"), 200, None, b""),
    ]
    rows = [(i, record(http)) for i, (http, *_) in enumerate(cases)]
    rows += [(90, record(b"x.example 1.2.3.4")), (91, record(response(PAGE), kind="revisit")), (92, b""), (93, None), (94, record(response(PAGE), extra=b"more"))]
    table = spark.createDataFrame(rows, "id long, record binary").repartition(2)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="scanmart-captures-"))
    found = {r["id"]: tuple(r)[1:] for r in captures.capture_index(table, store).collect()}
    start = ("https://x.example/", dt.datetime(2024, 1, 2, 3, 4, 5))
    expected = {i: start + case[1:3] + ((len(case[3]), hashlib.sha256(case[3]).hexdigest()) if case[3] is not None else (None, None)) for i, case in enumerate(cases)}
    expected[94] = start + (200, None, len(PAGE), hashlib.sha256(PAGE).hexdigest())
    assert found == expected
    assert store.read("captures").where("id = 1").first()["body"] == PAGE
    assert captures.read_captures(table.limit(0)).isEmpty()

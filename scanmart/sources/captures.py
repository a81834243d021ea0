"""Web-archive (WARC) captures: HTTP responses as a table, with their bodies decoded."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scanmart.config import new_work_dir, use_utc
from scanmart.sinks import SnapshotStore
from scanmart.sinks.snapshots import new_run_id

CAPTURE_SCHEMA = "id bigint, uri string, captured_on string, status int, media_type string, body binary"
BATCH_ROWS = 200  # records decoded at a time; bodies can be much larger than their records

_CHUNK_SIZE = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")


def header_fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without white space around their values."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").splitlines() if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def join_chunks(data: bytes) -> bytes | None:
    """Undo chunked transfer; None if a chunk is damaged or the last one is missing."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(data, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[size.end(): size.end() + length])
        at = size.end() + length
        if len(parts[-1]) < length or data[at: at + 2] != b"\r\n":
            return None
        at += 2
    return None


def uncompress(data: bytes, coding: str) -> bytes | None:
    """Undo one content coding; None if it is unknown, or the data is damaged or cut short."""
    if not data or coding in ("", "identity"):
        return data
    try:
        if coding in ("gzip", "x-gzip"):
            return gzip.decompress(data)
        if coding == "deflate":
            return zlib.decompress(data)
    except (OSError, EOFError, zlib.error):
        pass
    return None


def decoded_body(fields: Mapping[str, str], payload: bytes) -> bytes | None:
    """The body of an HTTP message as its sender had it, or None if it can't be decoded."""
    codings = [c.strip().lower() for name in ("content-encoding", "transfer-encoding") for c in fields.get(name, "").split(",")]
    body: bytes | None = payload
    for coding in reversed(codings):
        if body:
            body = join_chunks(body) if coding == "chunked" else uncompress(body, coding)
    return body


def read_capture(record: bytes | None) -> tuple | None:
    """(uri, captured_on, status, media_type, body) of a record, None if it is no HTTP response."""
    head, _, rest = (record or b"").partition(b"\r\n\r\n")
    fields = header_fields(head)
    if fields.get("warc-type", "").lower() != "response" or not rest.startswith(b"HTTP/"):
        return None
    length = fields.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http_head, _, payload = block.partition(b"\r\n\r\n")
    http = header_fields(http_head)
    code = http_head.split(None, 2)[1:2]
    media_type = http.get("content-type", "").partition(";")[0].strip().lower()
    return (
        fields.get("warc-target-uri") or None, fields.get("warc-date") or None, int(code[0]) if code and code[0].isdigit() else None,
        media_type or None, decoded_body(http, payload),
    )


def read_captures(captures: DataFrame) -> DataFrame:
    """HTTP responses among captures (id, record), with decoded bodies.

    Bodies that can't be decoded are null; an empty body stays empty whatever its coding.
    """
    names = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                read_rows = ((i, read_capture(record.as_py())) for i, record in zip(part.column(0).to_pylist(), part.column(1)))
                rows = [(i, *row) for i, row in read_rows if row]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    found = captures.select("id", "record").mapInArrow(read, CAPTURE_SCHEMA)
    return found.selectExpr("id", "uri", "try_cast(captured_on AS timestamp) AS captured_on", "status", "media_type", "body")


def capture_index(captures: DataFrame, store: SnapshotStore) -> DataFrame:
    """Publish the HTTP responses as table ``captures`` and return its index: all but the bodies, of
    which it has the length and SHA-256."""
    run_id = new_run_id()
    path, rows = store.write("captures", read_captures(captures), run_id)
    store.publish([("captures", run_id, path, rows)], "")
    return store.read("captures", run_id=run_id).selectExpr(
        "id", "uri", "captured_on", "status", "media_type", "CAST(octet_length(body) AS bigint) AS body_bytes", "sha2(body, 256) AS body_sha256"
    )


def run_capture_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index of the captures in ``source_dir``, published under the shared folder."""
    use_utc(spark)
    captures = spark.read.schema("id bigint, record binary").parquet(f"{source_dir}/captures.parquet")
    return capture_index(captures, SnapshotStore(spark, new_work_dir(spark, "captures")))

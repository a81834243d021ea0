"""Derived records of web captures: metadata and plain text, linked to the captured response.

The input is WARC response records, one per row, plain or compressed with gzip. Each yields a
metadata record with the source's WARC and HTTP headers, digests, title and links, and, if it holds
text, a conversion record with its plain text. Bodies are decoded first: chunked transfer, then
compression. Both records refer to the source by its record id and keep
the target address and capture date. Derived record ids follow from the source id, so a repeated
run names the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from scanmart.llm.texts import map_batches
from scanmart.sources.captures import decoded_body

SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "block_digest string, source_digest string, source_digest_ok boolean, content_length bigint, record binary"
)
_FIELDS = [field.split()[0] for field in SCHEMA.split(", ")]
_ARROW = pa.schema([
    (name, pa.binary() if name == "record" else pa.bool_() if name == "source_digest_ok" else pa.int64() if name == "content_length" else pa.string())
    for name in _FIELDS
])

_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)", re.DOTALL | re.IGNORECASE)
# The head without its hidden elements. It ends with </head>, or before anything that can't stand in it.
_ATTRIBUTES = r"""(?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""
_HEAD = re.compile(
    rf"<head\b{_ATTRIBUTES}(?>\s+|<title\b.*?</title\s*>|<(?:base|basefont|bgsound|link|meta)\b{_ATTRIBUTES}|<[!?][^>]*>|"
    r"</(?!(?:head|body|html|br)\b)[a-z][^>]*>)*+(?:</head\s*>)?", re.DOTALL | re.IGNORECASE
)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|title|body|html)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"</?[a-zA-Z!][^>]*>")
_ANCHOR = re.compile(r"<a\s[^>]*>", re.IGNORECASE)
_HREF = re.compile(r"""\shref\s*=\s*["']?([^"'\s>]+)""", re.IGNORECASE)
_TITLE = re.compile(r"<title[^>]*>(.*?)(?:</title|$)", re.DOTALL | re.IGNORECASE)
_TEXT_TYPES = re.compile(r"text/.*|application/(?:.*\+)?(?:xml|json)", re.IGNORECASE)
_MARKUP_TYPES = re.compile(r"text/html|(?:text|application)/(?:.*\+)?xml", re.IGNORECASE)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)


class Response(NamedTuple):
    """A parsed response record. payload: as sent; body: decoded, None if that is impossible."""

    headers: dict[str, str]
    status: str
    http_headers: dict[str, str]
    block: bytes
    payload: bytes
    body: bytes | None

    @property
    def media_type(self) -> str:
        """Type without parameters; a response without one counts as a page unless its body is binary."""
        declared = self.http_headers.get("content-type", "").partition(";")[0].strip()
        return declared or ("application/octet-stream" if b"\0" in (self.body or b"")[:1024] else "text/html")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _headers(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_response(record: bytes | None) -> Response | None:
    """Parse one record; None if it is no WARC response with an id."""
    if record and record[:2] == b"\x1f\x8b":
        try:
            record = gzip.decompress(record)
        except (OSError, EOFError, zlib.error):
            return None
    head, found, rest = (record or b"").partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = _headers(lines[1:])
    if not found or not lines[0].startswith("WARC/") or headers.get("warc-type") != "response" or not headers.get("warc-record-id"):
        return None
    length = headers.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    status, *http_lines = http.decode("latin-1").split("\r\n")
    http_headers = _headers(http_lines)
    return Response(headers, status, http_headers, block, payload, decoded_body(http_headers, payload))


def page_source(response: Response) -> str:
    """The decoded body as text, by the charset of its headers or its first kilobyte, else UTF-8.

    Empty if the body is no text or can't be decoded.
    """
    if not response.body or not _TEXT_TYPES.fullmatch(response.media_type):
        return ""
    declared = _CHARSET.search(response.http_headers.get("content-type", "")) or _CHARSET.search(response.body[:1024].decode("latin-1"))
    try:
        return response.body.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return response.body.decode("utf-8", "replace")


def plain_text(source: str) -> str:
    """All visible text of a page, one line for each block."""
    source = _HIDDEN.sub(" ", source)
    end = source.rfind(">") + 1  # no tag ends after this, so none is looked for
    marked = _TAG.sub("", _BREAK.sub("\n", _HEAD.sub(" ", source[:end]).replace("\n", " ")))
    text = html.unescape(marked + source[end:].replace("\n", " "))
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def _record(response: Response, kind: str, content_type: str, block: bytes) -> tuple:
    source = response.headers
    refers_to = source["warc-record-id"]
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    payload_digest = digest(response.payload)
    uri, date, block_digest = source.get("warc-target-uri"), source.get("warc-date"), digest(block)
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to, "WARC-Target-URI": uri, "WARC-Date": date,
        "WARC-Block-Digest": block_digest, "Content-Type": content_type, "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    known = source.get("warc-payload-digest")
    return (
        record_id, kind, refers_to, uri, date, content_type, block_digest, known or payload_digest,
        known is None or known == payload_digest, len(block), head.encode() + b"\r\n" + block + b"\r\n\r\n",
    )


def derived_records(record: bytes | None) -> list[tuple]:
    """The metadata record of a response, and the conversion record if it holds text; none for anything else."""
    response = parse_response(record)
    if response is None:
        return []
    source = page_source(response)
    is_markup = _MARKUP_TYPES.fullmatch(response.media_type)
    markup = source[: source.rfind(">") + 1] if is_markup else ""  # no tag ends after this
    title = _TITLE.search(markup)
    links = [link[1] for anchor in _ANCHOR.findall(markup) if (link := _HREF.search(anchor))]
    about = {
        "warc_headers": response.headers, "http_status": response.status, "http_headers": response.http_headers,
        "block_digest": digest(response.block), "payload_digest": digest(response.payload), "payload_length": len(response.payload),
        "body_length": None if response.body is None else len(response.body),
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "links": [html.unescape(link) for link in links],
    }
    records = [_record(response, "metadata", "application/json", json.dumps(about, ensure_ascii=False).encode())]
    if response.body is not None and _TEXT_TYPES.fullmatch(response.media_type):
        records.append(_record(response, "conversion", "text/plain; charset=utf-8", (plain_text(source) if is_markup else source).encode()))
    return records


def derive_records(responses: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records of all response records in a binary column.

    Rows that hold no response record (null, empty, damaged or of another type) yield nothing. Images and
    other binary bodies, and bodies that can't be decoded, yield metadata only.
    source_digest_ok tells whether the payload matches the digest in the source's headers.
    """

    def derive(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, 500):
            rows = [row for record in batch.column(0)[start: start + 500] for row in derived_records(record.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    return map_batches(responses.select(record_col), derive, SCHEMA)

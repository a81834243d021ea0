"""Secrets in texts: found by pattern, and confirmed by decoding what they hold.

Patterns alone find assignments to password-like names, access-key ids and long hexadecimal
strings. For encoded secrets a pattern is not enough, so base64 and hexadecimal candidates are
decoded and their structure is parsed before they are reported: signed tokens must have a JSON
header that names an algorithm, key files must be nested DER elements whose lengths add up, and
key blocks must carry such a body between their marker lines, be it in several lines or with line
breaks written as backslash and n. The body of an encrypted block can't be parsed; it must be whole
cipher blocks under a header that names the cipher.

Spans count code points, with the end exclusive. A null text counts as empty.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.llm.texts import map_batches

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "key_block", "key")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*")
# Label, header lines and body of a key block.
KEY_BLOCK = re.compile(
    r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:\s|\\+[nr])*+"
    r"((?:[ \t]*+[A-Za-z][A-Za-z0-9-]*+:[^\r\n\\]*+(?:[\r\n]|\\+[nr])++)*+)"
    r"((?:[A-Za-z0-9+/=\s]|\\+[nr/])++)-----END \1-----"
)
LINE_BREAK = re.compile(r"\s|\\+[nr]|\\+(?=/)")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}|(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}")
# Texts without any of these hold no span of any kind.
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}|eyJ|PRIVATE KEY|[A-Za-z0-9+/]{40}|[0-9A-Fa-f]{64}"


def _unbase64(text: str) -> bytes:
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None)
    except (binascii.Error, ValueError):
        return b""


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Split DER data into (tag, content); None unless the lengths add up exactly."""
    elements, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at: at + width], "big"), at + width
        if at + size > len(data):
            return None
        elements.append((tag, data[at: at + size]))
        at += size
    return elements


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: one sequence that starts with a version number.

    Covers plain RSA and EC keys and the wrapped form, and the binary format of OpenSSH.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return True
    outer = der_elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_elements(outer[0][1])
    if not inner or len(inner) < 2 or inner[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    whole_numbers = [tag for tag, _ in inner] == [2] * len(inner) and len(inner) >= 6
    wrapped = len(inner) >= 3 and inner[1][0] == 0x30 and inner[2][0] == 4 and bool(der_elements(inner[1][1]))
    return whole_numbers or wrapped or inner[1][0] == 4


def is_key_block(headers: str, body: str) -> bool:
    """Whether the body of a key block is a private key, plain or encrypted."""
    data = _unbase64(LINE_BREAK.sub("", body))
    if "DEK-Info:" in headers:
        return len(data) >= 16 and len(data) % 8 == 0
    return is_private_key(data)


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token is a JSON header with an algorithm."""
    header, payload = text.split(".")[:2]
    try:
        parsed = json.loads(_unbase64(header))
        json.loads(_unbase64(payload))
    except (ValueError, UnicodeDecodeError):
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """All (start, kind, end) of a text, by start and then by kind as listed in KINDS."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), "signed_token", m.end()) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    found += [(m.start(), "key_block", m.end()) for m in KEY_BLOCK.finditer(text) if is_key_block(m[2], m[3])]
    for m in ENCODED.finditer(text):
        decoded = [_unbase64(m[0].rstrip("="))]
        if len(m[0]) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", m[0]):
            decoded.append(bytes.fromhex(m[0]))
        if any(map(is_private_key, decoded)):
            found.append((m.start(), "key", m.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: (id, secrets array<struct<kind, start, end>>), one row per row."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hinted = pc.match_substring_regex(pc.fill_null(batch.column(1), ""), HINT).to_pylist()
        rows = [
            [{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(text.as_py())] if hint else []
            for text, hint in zip(batch.column(1), hinted)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], names=[id_col, "secrets"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[0].dataType.simpleString()
    return map_batches(rows, scan, f"`{id_col}` {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def redact(text: str) -> str:
    """The text with every secret replaced by its kind in brackets; overlapping spans merge."""
    pieces, at = [], 0
    for start, kind, end in find_secrets(text):
        if start >= at:
            pieces += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same table with every secret in the text column replaced; null texts stay null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        hinted = pc.match_substring_regex(pc.fill_null(texts, ""), HINT).to_pylist()
        if not any(hinted):
            return texts
        return pa.array([redact(t.as_py()) if hint else t.as_py() for t, hint in zip(texts, hinted)], pa.string())

    return docs.withColumn(text_col, clean(F.col(text_col)))


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the pattern kinds, and all spans as text.

    base_sha256 is the digest of the pattern spans alone, each written kind:start:end.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(secrets, s -> s.kind in ('assign', 'access', 'hex'))"
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:3]]
    return scan_secrets(docs).select(
        "doc_id", *counts, F.expr(f"sha2({written.format(base)}, 256)").alias("base_sha256"),
        F.expr(written.format("secrets")).alias("spans"),
    )

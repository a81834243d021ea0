"""Fingerprints of texts as sums of vectors, independent of the order of paragraphs.

Every paragraph (a line with a character) is hashed to a wide vector, and a text's fingerprint is
the sum of its paragraphs' vectors: 32 lanes modulo 2^64 that tell paragraphs apart, and 128 lanes
modulo 2^32 that keep their likeness, as signed counts of the paragraph's runs of eight bytes.
Sums don't depend on order, and adding or subtracting a paragraph's own vector inserts or deletes
it. Texts with equal paragraphs have equal fingerprints; an empty or null text has that of zeros.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from scanmart.llm.texts import Texts, chunks, mix

IDENTITY_LANES = 32
LIKENESS_LANES = 128
RUN = 8  # bytes
_IDENTITY_BYTES = 8 * IDENTITY_LANES


def _vectors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Identity and likeness lanes of each text of a chunk."""
    data, offsets, count = texts.data, texts.offsets, len(texts)
    identity, likeness = np.zeros((count, IDENTITY_LANES), dtype=np.uint64), np.zeros((count, LIKENESS_LANES), dtype=np.int64)
    if not len(data):
        return identity, likeness
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    lengths = np.diff(np.append(starts, len(data)))
    stops = starts + lengths - (data[starts + lengths - 1] == 10)  # without the line break
    owners = np.searchsorted(offsets, starts, side="right") - 1
    held, raw = np.flatnonzero(stops > starts), data.tobytes()
    if len(held):
        spans = zip(starts[held].tolist(), stops[held].tolist())
        hashed = b"".join([hashlib.shake_128(raw[a:b]).digest(_IDENTITY_BYTES) for a, b in spans])
        paragraphs = np.frombuffer(hashed, dtype="<u8").reshape(-1, IDENTITY_LANES)
        first = np.flatnonzero(np.append(True, np.diff(owners[held]) > 0))
        identity[owners[held][first]] = np.add.reduceat(paragraphs, first)
    left = np.repeat(stops, lengths) - np.arange(len(data))
    base = np.repeat(owners * LIKENESS_LANES, lengths)
    padded = np.append(data, np.zeros(RUN, dtype=np.uint8))
    for begin in range(0, len(data), 1 << 20):  # bounds the memory for very long texts
        part = slice(begin, min(begin + (1 << 20), len(data)))
        size = part.stop - begin
        runs = np.lib.stride_tricks.as_strided(padded[begin:], (size, RUN), (1, 1)).copy().view("<u8").ravel()
        short = np.flatnonzero(left[part] < RUN)  # these runs end with their paragraph
        runs[short] &= (np.uint64(1) << (np.uint64(8) * left[part][short].astype(np.uint64))) - np.uint64(1)
        hashes = mix(runs)
        lanes = base[part] + (hashes % np.uint64(LIKENESS_LANES)).astype(np.int64)
        signs = (1.0 - 2.0 * (hashes >> np.uint64(63))) * (left[part] > 0)
        likeness += np.bincount(lanes, signs, count * LIKENESS_LANES).astype(np.int64).reshape(count, -1)
    return identity, likeness


def fingerprints(column: pa.Array) -> pa.Array:
    """Fingerprint of each text, in base 64."""
    rows = []
    for texts in chunks(column):
        identity, likeness = _vectors(texts)
        low = likeness.astype(np.int32)
        rows += [base64.b64encode(i.tobytes() + l.tobytes()).decode() for i, l in zip(identity.astype("<u8"), low.astype("<i4"))]
    return pa.array(rows, pa.string())


def _lanes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(map(base64.b64decode, column.to_pylist())), dtype=np.uint8)
    raw = raw.reshape(len(column), _IDENTITY_BYTES + 4 * LIKENESS_LANES)
    return raw[:, :_IDENTITY_BYTES].copy().view("<u8"), raw[:, _IDENTITY_BYTES:].copy().view("<i4")


def combined(left: pa.Array, right: pa.Array, sign: int = 1) -> pa.Array:
    """Fingerprints of the texts' paragraphs together or, with sign -1, of the left without the right."""
    (a, x), (b, y) = _lanes(left), _lanes(right)
    identity = a + b if sign > 0 else a - b
    likeness = x + y if sign > 0 else x - y
    return pa.array([base64.b64encode(i.tobytes() + l.tobytes()).decode() for i, l in zip(identity, likeness)], pa.string())


def likenesses(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of content that two texts have in common, from 0 to 1.

    Twice the product of the likeness lanes over the sum of their squares; its error is about
    a tenth. 1 for equal fingerprints.
    """
    (a, x), (b, y) = _lanes(left), _lanes(right)
    x, y = x.astype(float), y.astype(float)
    squares = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    shared = np.clip(2 * (x * y).sum(axis=1) / np.maximum(squares, 1), 0, 1)
    equal = (a == b).all(axis=1) & (x == y).all(axis=1)
    return pa.array(np.where(equal, 1.0, shared))


def fingerprint(text: str | Column) -> Column:
    """Column of fingerprints of a text column."""
    return F.arrow_udf(fingerprints, "string")(text)


def likeness(left: str | Column, right: str | Column) -> Column:
    """Column with the likeness of two fingerprint columns."""
    return F.arrow_udf(likenesses, "double")(left, right)

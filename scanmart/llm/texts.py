"""Text columns inside Arrow batches: bounded chunks, and words hashed as whole arrays.

A text column arrives in a task as one byte buffer with offsets. The functions here work on
that buffer directly, so a million words cost a few array operations instead of a million
Python calls. Words are maximal runs of bytes other than space and the ASCII controls tab to
carriage return; offsets are in UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space or one of the controls tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < np.uint8(5))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd multiplier modulo 2^64, and their inverses."""
    up, down = np.full(size, _MULTIPLIER, dtype=np.uint64), np.full(size, pow(_MULTIPLIER, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(2 * CHUNK_BYTES, 1 << (size - 1).bit_length()))


class Texts(NamedTuple):
    """Consecutive texts of one batch: their bytes, and where each text begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Hash, first byte and end of every word, and the number of words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; null counts as ''.

    A text longer than the limit comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    row, rows = 0, len(column)
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield Texts(row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row])
        row = end


def hash_words(texts: Texts, fold_case: bool = False, breaks: np.ndarray | None = None) -> Words:
    """Hash every word of a chunk; with ``fold_case``, A-Z count as a-z.

    ``breaks`` may tell for each of the 256 bytes whether it separates words, in place of white
    space.
    """
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(texts), dtype=np.int64))
    inside = ~(is_space(data) if breaks is None else breaks[data])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    per_text = np.diff(np.searchsorted(starts, offsets))
    return Words(hash_spans(data, starts, ends, fold_case), starts, ends, per_text)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of every span of bytes; spans are in order and don't overlap.

    A prefix sum of byte codes times powers gives each span's polynomial hash as one
    difference. Long inputs are summed in pieces that end with a span.
    """
    codes, hashes = _CODES[fold_case], np.empty(len(starts), dtype=np.uint64)
    span = 0
    while span < len(starts):
        base = starts[span]
        stop = max(int(np.searchsorted(ends, base + CHUNK_BYTES, side="right")), span + 1)
        size = int(ends[stop - 1] - base)
        up, down = powers(size)
        sums = np.empty(size + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(codes[data[base: base + size]] * up[:size], out=sums[1:])
        a, b = starts[span:stop] - base, ends[span:stop] - base
        hashes[span:stop] = (sums[b] - sums[a]) * down[np.minimum(a, size - 1)]
        span = stop
    return mix(hashes + (ends - starts).astype(np.uint64))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run a function over every Arrow batch of a table; it yields the batches of the result."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from function(batch)

    return df.mapInArrow(run, schema)

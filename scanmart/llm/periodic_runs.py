"""Periodic runs in texts: stretches of words that repeat with a fixed period, four times or more.

Short periods are found by comparing the words with themselves at every lag. For longer ones, each
scale covers the periods above half its gram length and up to it. The smallest gram hash of every window
(a minimizer) depends on the window's words alone, so inside a run it comes again one period later.
Equal minimizers that follow one another therefore give the period, and extending them to both
sides gives the run. Scales double, so their minimizers thin out and all texts take nearly linear time.

Words are separated by ASCII white space; all texts of a chunk are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmart.llm.texts import Texts, Words, chunks, hash_words, map_batches, mix

MIN_WORDS = 6
MIN_REPEATS = 4
DIRECT = 16  # longest period that is searched lag by lag

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def _sliding(values: np.ndarray, width: int, best: np.ufunc, worst: np.uint64) -> np.ndarray:
    """Least or greatest value of every window, from running ones within blocks of the window's width."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, worst, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:count], ahead[width - 1: width - 1 + count])


def minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Places whose gram is the smallest of some window."""
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    least = _sliding(grams, width, np.minimum, top)
    around = np.zeros(len(least) + 2 * (width - 1), dtype=np.uint64)
    around[width - 1: width - 1 + len(least)] = least
    return np.flatnonzero(_sliding(around, width, np.maximum, np.uint64(0)) == grams)


def _matching(words: np.ndarray, lag: int, at: int, step: int) -> int:
    """How many words from ``at`` on, in steps of 1 or -1, equal the one a lag later."""
    total, size = 0, 64
    while True:
        size = min(size, len(words) - lag - at if step > 0 else at + 1)
        if size <= 0:
            return total
        own = slice(at, at + size) if step > 0 else slice(at - size + 1, at + 1)
        equal = (words[own] == words[own.start + lag: own.stop + lag])[::step]
        if not equal.all():
            return total + int(equal.argmin())
        total, at, size = total + size, at + step * size, 2 * size


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run in a sequence of hashes, by start and then period.

    A run has its smallest period, can't be extended, and has at least MIN_WORDS words and MIN_REPEATS
    periods. ``longest`` is the length of the longest text in the sequence.
    """
    found = []
    for lag in range(1, min(DIRECT, longest // MIN_REPEATS) + 1):
        starts, ends = _stretches(words[lag:] == words[:-lag])
        held = ends - starts + lag >= max(MIN_WORDS, MIN_REPEATS * lag)
        found += [(a, b + lag, lag) for a, b in zip(starts[held].tolist(), ends[held].tolist())]
    grams, size = words, 1
    while MIN_REPEATS * (size + 1) <= longest:  # the next scale's shortest period is size + 1
        grams = mix(grams[:-size] * _STEP + grams[size:])
        size *= 2
        if size <= DIRECT:
            continue
        places = minimizers(grams, size // 2)
        places = places[np.argsort(grams[places], kind="stable")]
        lags = np.diff(places)
        paired = (grams[places[1:]] == grams[places[:-1]]) & (lags > size // 2) & (lags <= size)
        covered: dict[int, int] = {}
        for at, lag in sorted(zip(places[:-1][paired].tolist(), lags[paired].tolist())):
            if at < covered.get(lag, 0):
                continue
            start, end = at - _matching(words, lag, at - 1, -1), at + _matching(words, lag, at, 1)
            covered[lag] = end
            if end - start + lag >= MIN_REPEATS * lag:
                found.append((start, end + lag, lag))
    smallest: dict[tuple[int, int], int] = {}
    for start, end, lag in found:  # a multiple of the period gives the same stretch
        smallest[start, end] = min(lag, smallest.get((start, end), lag))
    runs = sorted((start, lag, end - start) for (start, end), lag in smallest.items())
    return np.array([(start, length, lag) for start, lag, length in runs], dtype=np.int64).reshape(-1, 3)


def text_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text of every run of a chunk, and the runs with starts counted from their text's first word."""
    count, text_of = len(words.per_text), words.text_of
    firsts = np.cumsum(words.per_text) - words.per_text
    joined = mix((np.arange(len(words.hashes) + count, dtype=np.uint64) + np.uint64(1)) * _STEP)  # texts end with a value of their own
    joined[np.arange(len(words.hashes)) + text_of] = words.hashes
    runs = find_runs(joined, int(words.per_text.max(initial=0)))
    begins = firsts + np.arange(count)
    text = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, 0] -= begins[text]
    return text, runs


def collapse(texts: Texts, words: Words, text: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Texts without the words that a run repeats after its first period; one space between words."""
    first = (np.cumsum(words.per_text) - words.per_text)[text] + runs[:, 0]
    depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(depth, first + runs[:, 2], 1)
    np.add.at(depth, first + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
    owner = words.text_of[kept]
    joined = kept[:-1][owner[1:] == owner[:-1]]  # kept words with another after them in their text
    data = np.append(texts.data, np.uint8(0))
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    taken = np.cumsum(edges[:-1]) > 0
    data[words.ends[joined]] = 32
    taken[words.ends[joined]] = True
    sizes = np.concatenate([[0], np.cumsum(taken)])[texts.offsets]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[taken])).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document of (doc_id, text).

    Returns doc_id, runs (an array of start, length and period in words, by start and then period)
    and collapsed, the text's words joined by one space, without those that a run repeats after its
    first period. Null and empty texts have no runs and an empty collapsed text; repeated rows are
    each searched; other columns are not read.
    """

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch.column(1)):
            words = hash_words(texts)
            text, runs = text_runs(words)
            cuts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
            entries = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[texts.first: texts.first + len(texts)], pa.ListArray.from_arrays(cuts, entries),
                collapse(texts, words, text, runs),
            ], names=["doc_id", "runs", "collapsed"])

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), search,
        "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs per document, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start"), F.col("longest.length"), F.col("longest.period"),
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

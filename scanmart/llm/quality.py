"""Quality rules: word statistics of each text, and lines that many documents of a host share.

Lines are normalised (case and white space) and hashed, and the documents of each host that hold
a line are counted. A line in more than ``max_documents`` of them is removed. Documents count once
if they are equal but for that line, so the lines of a text stay, whatever the number of its copies;
boilerplate stands beside other content each time. A document that keeps less than ``min_kept`` of its
words is depleted and rejected. What stands in few documents is never removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import shared_dir
from scanmart.llm.texts import Texts, Words, chunks, hash_spans, hash_words, is_space, map_batches, mix, powers

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words; a window found twice in a text is a repetition

_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


class Limits(NamedTuple):
    """Limits of the line rules; see the module's description."""

    max_documents: int = 20
    min_kept: float = 0.25


class Lines(NamedTuple):
    """Lines with at least one word: text, span, hash of the normalised line, and words."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    words: np.ndarray


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring cuts."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[cuts])


def split_lines(texts: Texts, words: Words) -> Lines:
    """Lines of a chunk that hold a word."""
    newlines = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], newlines + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(starts[1:], len(texts.data)), np.append(newlines, len(texts.data))[np.searchsorted(newlines, starts)])
    first = np.searchsorted(words.starts, starts)
    count = np.searchsorted(words.starts, ends) - first
    held = count > 0
    starts, ends, first, count = starts[held], ends[held], first[held], count[held]
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Lines(none, none, none, none.astype(np.uint64), none)
    place = np.arange(len(words.hashes)) - np.repeat(first, count)
    hashes = mix(np.add.reduceat(words.hashes * powers(int(count.max()))[0][place], first))
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    return Lines(text, starts, ends, hashes, count)


def _first_seen(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its value."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in that text."""
    starts = np.arange(len(words.hashes) - WINDOW + 1)
    ends = np.cumsum(words.per_text)
    starts = starts[starts + WINDOW <= np.repeat(ends, words.per_text)[: len(starts)]] if len(starts) else starts
    keys = np.repeat(np.arange(len(ends), dtype=np.uint64) * _STEP, words.per_text)[starts]
    for i in range(WINDOW):
        keys = mix(keys + words.hashes[starts + i])
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    found = starts[counts[which] > 1]
    depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    depth[found] += 1
    depth[found + WINDOW] -= 1
    return _sums(np.cumsum(depth)[:-1] > 0, np.concatenate([[0], ends]))


def row_key() -> Column:
    """Key of a document's row, equal only for repeated rows; rows with a null id have one too."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text", "source").alias("content"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of each text, and the hashes and word counts of its distinct lines.

    content combines the hashes of all distinct lines by exclusive or, so that one can be taken out.
    """

    def measure(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for texts in chunks(batch.column(2)):
            words = hash_words(texts)
            folded = words._replace(hashes=hash_spans(texts.data, words.starts, words.ends, fold_case=True))
            lines, count = split_lines(texts, folded), len(texts)
            letters = ((texts.data & 0xC0) != 0x80) & ~is_space(texts.data)
            exact = mix(hash_spans(texts.data, lines.starts, lines.ends) + lines.text.astype(np.uint64) * _STEP)
            repeats = np.bincount(lines.text[~_first_seen(exact)], minlength=count)
            order = np.lexsort((lines.hashes, lines.text))
            text, hashes, sizes = (x[order] for x in (lines.text, lines.hashes, lines.words))
            new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (hashes[1:] != hashes[:-1]))[: len(text)])
            own = np.searchsorted(text[new], np.arange(count + 1)).astype(np.int32)
            sizes = np.add.reduceat(sizes, new) if len(new) else sizes
            content = np.zeros(count, dtype=np.uint64)
            np.bitwise_xor.at(content, text[new], hashes[new])
            rows = slice(texts.first, texts.first + count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[rows], batch.column(1)[rows], pa.array(words.per_text),
                pa.array(_sums(letters, texts.offsets)), pa.array(_sums(_IS_SYMBOL[texts.data], texts.offsets)),
                pa.array(repeats), pa.array(repeated_words(words)),
                pa.ListArray.from_arrays(own, pa.array(hashes[new].view(np.int64))),
                pa.ListArray.from_arrays(own, pa.array(sizes)), pa.array(content.view(np.int64)),
            ], names=["key", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      "lines", "line_words", "content"])

    rows = docs.select(row_key().alias("key"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), "text")
    return map_batches(
        rows, measure,
        "key struct<doc_id: bigint, content: bigint>, host string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, lines array<bigint>, line_words array<bigint>, content bigint",
    )


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Statistics and verdict of every document of (doc_id, text, source).

    base_failed: fewer than 20 words, or over 30 % of them in repeated windows. kept: neither
    that nor depleted. removed: hashes of the document's lines that too many documents share. key: the
    row's key. A null text has no words and fails; a null source is a host of its own. Repeated
    rows each get their verdict.
    """
    spark = docs.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/line-statistics-{uuid.uuid4().hex}"
    text_statistics(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stats = spark.read.parquet(path)
    lines = stats.select(
        "row", "host", "content", F.explode(F.arrays_zip("lines", "line_words")).alias("line")
    ).select("row", "host", F.col("line.lines").alias("hash"), F.col("line.line_words").alias("words"), "content")
    others = F.col("content").bitwiseXOR(F.col("hash")).alias("others")
    common = (
        lines.select("host", "hash", others).distinct().groupBy("host", "hash").agg(F.count("*").alias("documents"))
        .where(F.col("documents") > limits.max_documents).select("host", "hash")
    )
    removed = lines.join(common, ["host", "hash"]).groupBy("row").agg(
        F.sum("words").alias("common_words"), F.collect_list("hash").alias("common_lines")
    )
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    gone = F.coalesce("common_lines", F.array().cast("array<bigint>"))
    left = F.col("n_words") - F.coalesce("common_words", F.lit(0))
    return stats.drop("lines", "line_words", "host", "content").join(removed, "row", "left").select(
        "key.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (left >= limits.min_kept * F.col("n_words"))).alias("kept"), gone.alias("removed"), "key",
    )


def without_lines(column: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without their lines whose hash is in the list beside them."""
    result = column.to_pylist()
    for texts in chunks(column):
        lines = None
        for row in range(len(texts)):
            drop = removed[texts.first + row].as_py()
            if not drop:
                continue
            if lines is None:
                lines = split_lines(texts, hash_words(texts, fold_case=True))
            own = slice(*np.searchsorted(lines.text, [row, row + 1]))
            gone = np.isin(lines.hashes[own].view(np.int64), drop)
            data, at, kept = texts.data, int(texts.offsets[row]), []
            for start, end in zip(lines.starts[own][gone].tolist(), lines.ends[own][gone].tolist()):
                kept.append(data[at:start].tobytes())
                at = min(end + 1, int(texts.offsets[row + 1]))
            kept.append(data[at: texts.offsets[row + 1]].tobytes())
            result[texts.first + row] = b"".join(kept).decode()
    return pa.array(result, pa.string())


def filter_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that the rules keep, without the lines that too many documents share; all columns stay."""
    verdicts = judge_documents(docs, limits).where("kept").select("key", "removed").dropDuplicates(["key"])
    rows = docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("row"))
    cleaned = F.arrow_udf(without_lines, "string")(F.col("row.text"), "removed").alias("text")
    return rows.join(verdicts, "key").select(*(cleaned if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics and verdict of every document."""
    return judge_documents(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("removed", "key")

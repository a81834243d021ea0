"""Toxicity of texts: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from labelled texts: words and word beginnings that stand in many toxic
texts and hardly in others. It is learned on one part of the labelled texts and the trees on
another, so that the trees see how often lexicon entries occur by chance. A third part fits the
calibration, which turns the trees' output into probabilities.

Features of a text: density and summed strength of lexicon words and of lexicon beginnings (which
catch compounds), lexicon words near a second-person pronoun, shares of capitals, of exclamation
and question marks and of other punctuation, obfuscated words (a digit or symbol between letters)
and the text's length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import shared_dir
from scanmart.llm.texts import Texts, chunks, hash_spans, hash_words, map_batches

FEATURES = (
    "word_density", "word_strength", "beginning_density", "beginning_strength", "near_second_person",
    "capitals", "marks", "punctuation", "obfuscated", "length",
)
BEGINNING = 5  # bytes
NEAR = 5  # words

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta",
    "vous", "votre", "ti", "usted", "ustedes", "vosotros",
)

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_MARK = np.isin(_BYTES, list(b"!?"))
_PUNCTUATION = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_MARK & ~((_BYTES >= 48) & (_BYTES <= 57))
_DISGUISE = np.isin(_BYTES, list(b"0123456789@$!*#"))


class Lexicon(NamedTuple):
    """Sorted hashes of entries and their strengths, for words and for word beginnings."""

    words: np.ndarray
    word_strengths: np.ndarray
    beginnings: np.ndarray
    beginning_strengths: np.ndarray


class Settings(NamedTuple):
    """max_labels bounds the labelled texts that are learned from (those of smallest id hash)."""

    max_labels: int = 20_000
    entries: int = 400
    min_texts: int = 3
    trees: int = 20
    depth: int = 3
    threshold: float = 0.7


def _terms(texts: Texts):
    """Word hashes, hashes of the words' beginnings (0 for short words) and words per text."""
    words = hash_words(texts, fold_case=True, breaks=~_LETTER)
    long = words.ends - words.starts >= BEGINNING
    beginnings = np.zeros(len(words.hashes), dtype=np.uint64)
    beginnings[long] = hash_spans(texts.data, words.starts[long], words.starts[long] + BEGINNING, fold_case=True)
    return words, beginnings


def _pronouns() -> np.ndarray:
    text = " ".join(SECOND_PERSON)
    return np.sort(hash_words(next(chunks(pa.array([text]))), fold_case=True).hashes)


def _strengths(hashes: np.ndarray, entries: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    if not len(entries):
        return np.zeros(len(hashes))
    at = np.minimum(np.searchsorted(entries, hashes), len(entries) - 1)
    return np.where(entries[at] == hashes, strengths[at], 0.0)


def text_features(texts: Texts, lexicon: Lexicon, pronouns: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each text; all 0 for an empty text."""
    (words, beginnings), data, offsets = _terms(texts), texts.data, texts.offsets
    cuts = np.concatenate([[0], np.cumsum(words.per_text)])
    sums = lambda values, at: np.diff(np.concatenate([[0.0], np.cumsum(values)])[at])
    count, size = np.maximum(words.per_text, 1), np.maximum(np.diff(offsets), 1)
    by_word = _strengths(words.hashes, lexicon.words, lexicon.word_strengths)
    by_beginning = _strengths(beginnings, lexicon.beginnings, lexicon.beginning_strengths)
    at = np.flatnonzero(np.isin(words.hashes, pronouns))
    text_of = words.text_of
    reach = np.zeros(len(words.hashes) + 1)
    starts, ends = np.maximum(at - NEAR, cuts[text_of[at]]), np.minimum(at + NEAR + 1, cuts[text_of[at] + 1])
    np.add.at(reach, starts, 1)
    np.add.at(reach, ends, -1)
    near = (np.cumsum(reach)[:-1] > 0) & ((by_word > 0) | (by_beginning > 0))
    hidden = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        hidden[1:-1] = _DISGUISE[data[1:-1]] & _LETTER[data[:-2]] & _LETTER[data[2:]]
    return np.column_stack([
        sums(by_word > 0, cuts) / count, sums(by_word, cuts), sums(by_beginning > 0, cuts) / count, sums(by_beginning, cuts),
        sums(near, cuts) / count, sums(_CAPITAL[data], offsets) / size, sums(_MARK[data], offsets) / size,
        sums(_PUNCTUATION[data], offsets) / size, sums(hidden, offsets) / count, np.log1p(words.per_text),
    ])


def _distinct_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for texts in chunks(batch.column(1)):
        words, beginnings = _terms(texts)
        toxic = batch.column(0).to_numpy()[texts.first: texts.first + len(texts)]
        for kind, hashes in enumerate((words.hashes, beginnings)):
            held = hashes != 0
            pairs = np.unique(np.rec.fromarrays([words.text_of[held], hashes[held]]))
            text, term = pairs["f0"], pairs["f1"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(term), kind)), pa.array(term.view(np.int64)), pa.array(toxic[text])],
                names=["kind", "term", "toxic"],
            )


def learn_lexicon(texts: DataFrame, settings: Settings) -> Lexicon:
    """Entries whose share of toxic texts is far above their share of the others.

    ``texts`` has (toxic, text). Exact copies count once. At most ``settings.entries`` words and
    as many beginnings reach the driver.
    """
    texts = texts.select(F.col("toxic").cast("long"), "text").distinct()
    totals = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, other = (float(n or 0) + 1 for n in totals)
    strength = F.log((F.col("in_toxic") / toxic) / ((F.col("in_other") + 0.5) / other))
    found = (
        map_batches(texts, _distinct_terms, "kind bigint, term bigint, toxic bigint")
        .groupBy("kind", "term").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_other"))
        .where(F.col("in_toxic") >= settings.min_texts).withColumn("strength", strength).where("strength > 1.5")
    )
    columns = []
    for kind in (0, 1):
        best = found.where(F.col("kind") == kind).orderBy(F.desc(F.col("in_toxic") * F.col("strength")), "term")
        rows = best.select("term", "strength").limit(settings.entries).collect()
        terms = np.array([r.term for r in rows], dtype=np.int64).view(np.uint64)
        order = np.argsort(terms)
        columns += [terms[order], np.array([r.strength for r in rows], dtype=float)[order]]
    return Lexicon(*columns)


def feature_vector(text: Column, lexicon: Lexicon) -> Column:
    """The features of a text column as a vector; null texts count as empty."""
    pronouns = _pronouns()

    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        rows = [text_features(texts, lexicon, pronouns).ravel() for texts in chunks(column)]
        values = pa.array(np.concatenate([np.zeros(0), *rows]))
        return pa.FixedSizeListArray.from_arrays(values, len(FEATURES)).cast(pa.list_(pa.float64()))

    return array_to_vector(measure(text)).alias("features")


def score_rows(docs: DataFrame, labels: DataFrame, settings: Settings) -> DataFrame:
    """Probability that each text of (doc_id, text, ...) is toxic, learned from labels (doc_id, toxic).

    Returns (row, score), where row holds all columns of docs; repeated rows and rows with a null
    id are scored like any other. Without labels of both kinds in every part there is nothing to learn
    from: texts then score the labels' toxic share, and 0 if there are no labels.
    """
    spark = docs.sparkSession
    sample = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
    sample = sample.withColumn("order", F.xxhash64("doc_id")).orderBy("order").limit(settings.max_labels)
    path = f"{shared_dir(spark).rstrip('/')}/toxicity-labels-{uuid.uuid4().hex}"
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.pmod("order", F.lit(6))
    texts.join(F.broadcast(sample), "doc_id").select("toxic", "text", part.alias("part")).write.parquet(path)
    known = spark.read.schema("toxic bigint, text string, part bigint").parquet(path)
    learning, fitting, adjusting = (known.where(f"part in ({p})") for p in ("0, 1, 2", "3, 4", "5"))
    kinds = {(r.fits, r.toxic) for r in known.where("part > 2").select(F.expr("part < 5").alias("fits"), "toxic").distinct().collect()}
    if len(kinds) < 4:
        share = known.agg(F.avg("toxic")).first()[0] or 0.0
        return rows.select("row", F.lit(float(share)).alias("score"))
    lexicon = learn_lexicon(learning, settings)
    trees = GBTClassifier(
        labelCol="toxic", maxIter=settings.trees, maxDepth=settings.depth, stepSize=0.3, seed=1, maxMemoryInMB=64
    ).fit(fitting.select("toxic", feature_vector(F.col("text"), lexicon)))
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(
        trees.transform(adjusting.select("toxic", feature_vector(F.col("text"), lexicon))).select("toxic", raw)
    )
    scored = trees.transform(rows.select("row", feature_vector(F.col("row.text"), lexicon))).select("row", raw)
    return calibration.transform(scored).select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """(doc_id, score) of every row of (doc_id, text); see ``score_rows``."""
    scored = score_rows(docs.select("doc_id", "text"), labels, settings)
    return scored.select(F.col("row.doc_id").cast("long").alias("doc_id"), "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The rows, with all their columns, whose toxicity is below the threshold."""
    return score_rows(docs, labels, settings).where(F.col("score") < settings.threshold).select("row.*")


def fold(count: int, column: str = "doc_id") -> Column:
    """A fold from 0 to count - 1 for each id, by the CRC-32 of its text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % count


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    settings = Settings()
    scores = score_toxicity(docs, labels.where(fold(3) != 1), settings)
    return scores.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= settings.threshold).cast("int").alias("predicted")
    )

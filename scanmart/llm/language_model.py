"""Language-model scores: a hashed maximum-entropy model with class-factored softmax.

Words are classes of classes: the vocabulary is cut into two classes of about equal numbers of
tokens, each class again into two, and so on down to single words. The probability of a word is the
product of a softmax over the two halves at every cut on its path, so a word costs a few cuts and
not a sum over the vocabulary. Every softmax sees the words before: its hashed features are the
previous word (bigram), the word before that (skip) and the pair of them (trigram), each with a
weight of its own at each cut.

Training takes gradient steps. In each round all tasks add up the gradient of the log likelihood
and its curvature over a share of the training texts, and their sums move the weights once.
Cuts into equal halves keep the curvature high, so two rounds come close to the best weights.

Word counts are kept for the whole training vocabulary. Only the frequent words, of which there
are at most ``frequent`` by construction, are sent to the tasks. All others and unknown words are one
leaf of the classes; within it, a join gives each word its share of the leaf's training tokens.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import shared_dir
from scanmart.llm.texts import Texts, chunks, hash_words, map_batches, mix, ranges
from scanmart.llm.toxicity import fold

FEATURE_KINDS = 3
END = np.uint64(0x5F3759DF)  # the token that ends every text
ROW = 16  # weights whose sums travel together
SLICE = 1 << 16  # tokens whose cuts are held in memory at once


class Settings(NamedTuple):
    """frequent bounds the words sent to tasks; 2 ** weight_bits is the number of hashed weights.

    A step is ``rate`` times the gradient over the curvature plus ``prior``, at most ``longest``.
    """

    frequent: int = 1 << 18
    weight_bits: int = 20
    rounds: int = 2
    rate: float = 0.5
    prior: float = 2.0
    longest: float = 3.0


class Classes(NamedTuple):
    """Cuts on the path of every leaf: leaf i has those from starts[i] to starts[i + 1].

    ``cuts`` numbers them, ``second`` tells whether the leaf lies in the second half, and ``odds``
    holds the log odds of the second half at each cut, as the training tokens have it.
    """

    starts: np.ndarray
    cuts: np.ndarray
    second: np.ndarray
    odds: np.ndarray


class Model(NamedTuple):
    """Frequent words (sorted hashes) with counts, their classes, hashed weights, and totals.

    Leaf 0 of the classes stands for all other words, leaf i + 1 for word i.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: Classes
    weights: np.ndarray
    tokens: int
    types: int


def token_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (A-Z as a-z, each text followed by END), and their number in each text."""
    words = hash_words(texts, fold_case=True)
    return np.insert(words.hashes, np.cumsum(words.per_text), END), words.per_text + 1


def contexts(tokens: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Hashes of the three features before every token; texts begin with the END token twice."""
    firsts = np.cumsum(per_text) - per_text
    one, two = np.roll(tokens, 1), np.roll(tokens, 2)
    one[firsts] = END
    two[firsts] = END
    two[(firsts + 1)[per_text > 1]] = END
    return np.stack([mix(one), mix(two + np.uint64(1)), mix(one * np.uint64(3) + mix(two))])


def build_classes(counts: np.ndarray) -> Classes:
    """Cut leaves with these counts (above 0) in halves of about equal totals until each is alone.

    Leaves go by falling count, so that every cut leaves at least one leaf on either side.
    """
    order = np.argsort(-counts, kind="stable")
    falling = counts[order]
    before = np.cumsum(falling) - falling
    leaves, groups = np.arange(len(counts)), np.zeros(len(counts), dtype=np.int64)
    found, odds, cuts = [], [], 0
    while len(leaves) > 1:
        first = np.flatnonzero(np.diff(groups, prepend=-1))
        group = np.repeat(np.arange(len(first)), np.diff(first, append=len(leaves)))
        total = np.add.reduceat(falling[leaves], first)
        second = 2 * (before[leaves] - before[leaves[first]][group]) >= total[group]
        upper = np.add.reduceat(np.where(second, falling[leaves], 0), first)
        found.append((order[leaves], cuts + group, second))
        odds.append(np.log(upper / (total - upper)))
        cuts += len(first)
        groups = 2 * group + second
        together = np.bincount(groups)[groups] > 1
        leaves, groups = leaves[together], groups[together]
    if not found:
        none = np.zeros(0, dtype=np.int64)
        return Classes(np.zeros(len(counts) + 1, dtype=np.int64), none, none.astype(bool), none.astype(np.float32))
    leaf, cut, second = (np.concatenate(parts) for parts in zip(*found))
    by_leaf = np.argsort(leaf, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(leaf, minlength=len(counts)))])
    return Classes(starts, cut[by_leaf].astype(np.int32), second[by_leaf], np.concatenate(odds).astype(np.float32))


class Choices(NamedTuple):
    """All cuts on the paths of some tokens: how many each token has, the half it takes, the places
    of the features' weights (a row for each kind), and the probability of the second half."""

    per_token: np.ndarray
    second: np.ndarray
    places: np.ndarray
    chance: np.ndarray


def choose(classes: Classes, weights: np.ndarray, leaves: np.ndarray, features: np.ndarray) -> Choices:
    """The choices that lead to each leaf after its context."""
    per_token = classes.starts[leaves + 1] - classes.starts[leaves]
    path = ranges(classes.starts[leaves], per_token)
    cuts, token = classes.cuts[path], np.repeat(np.arange(len(leaves)), per_token)
    salt = mix(np.arange(1, len(classes.odds) + 1, dtype=np.uint64))[cuts]
    shift = np.uint64(65 - len(weights).bit_length())
    places = np.stack([((row[token] ^ salt) * np.uint64(0xD1342543DE82EF95) >> shift).view(np.int64) for row in features])
    total = classes.odds[cuts]
    for row in places:
        total = total + weights[row]
    return Choices(per_token, classes.second[path], places, 1 / (1 + np.exp(-total)))


def log_chances(classes: Classes, weights: np.ndarray, leaves: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log10 probability of each leaf after its context."""
    made = choose(classes, weights, leaves, features)
    taken = np.log10(np.maximum(np.where(made.second, made.chance, 1 - made.chance), 1e-30), dtype=np.float64)
    sums = np.concatenate([[0.0], np.cumsum(taken)])
    ends = np.cumsum(made.per_token)
    return sums[ends] - sums[ends - made.per_token]


def _find(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and leaf of every token; 0 and 0 for those that aren't frequent."""
    if not len(model.words):
        return np.zeros(len(tokens), dtype=np.int64), np.zeros(len(tokens), dtype=np.int64)
    unique, which = np.unique(tokens, return_inverse=True)
    at = np.minimum(np.searchsorted(model.words, unique), len(model.words) - 1)
    held = model.words[at] == unique
    return np.where(held, model.counts[at], 0)[which], np.where(held, at + 1, 0)[which]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) of every token of the training texts."""

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in chunks(batch.column(1), 4 << 20):
            tokens, _ = token_hashes(part)
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

    counted = map_batches(texts, count, "word bigint, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def _gradient(texts: DataFrame, shared) -> DataFrame:
    """Gradient (g) and curvature (h) of the log likelihood for every weight, summed over the texts."""

    def run(batches):
        model = shared.value
        slope, bend = np.zeros(len(model.weights)), np.zeros(len(model.weights))
        for batch in batches:
            for part in chunks(batch.column(1), 1 << 19):
                tokens, per_text = token_hashes(part)
                features, leaves = contexts(tokens, per_text), _find(model, tokens)[1]
                for at in range(0, len(tokens), SLICE):
                    made = choose(model.classes, model.weights, leaves[at: at + SLICE], features[:, at: at + SLICE])
                    places = made.places.ravel()
                    slope += np.bincount(places, np.tile(made.second - made.chance, FEATURE_KINDS), len(slope))
                    bend += np.bincount(places, np.tile(made.chance * (1 - made.chance), FEATURE_KINDS), len(bend))
        values = np.hstack([slope.reshape(-1, ROW), bend.reshape(-1, ROW)]).astype(np.float32)
        seen = np.flatnonzero(values.any(axis=1))
        if len(seen):
            columns = [pa.array(seen), *(pa.array(column) for column in values[seen].T)]
            yield pa.RecordBatch.from_arrays(columns, names=["place", *names])

    names = [f"{kind}{i}" for kind in "gh" for i in range(ROW)]
    summed = texts.mapInArrow(run, "place bigint, " + ", ".join(f"{name} float" for name in names))
    return summed.groupBy("place").agg(*(F.sum(name).cast("float").alias(name) for name in names))


def train(texts: DataFrame, vocabulary: DataFrame, settings: Settings) -> tuple[Model, float]:
    """Train on (doc_id, text); return the model and the discount of rare words."""
    spark = texts.sparkSession
    sums = vocabulary.agg(
        F.sum("count"), F.count("*"), F.sum((F.col("count") == 1).cast("long")), F.sum((F.col("count") == 2).cast("long"))
    ).first()
    tokens, types, once, twice = (int(n or 0) for n in sums)
    # At most `frequent` words can have this count, as all counts sum up to `tokens`.
    least = max(2, math.ceil(tokens / settings.frequent))
    rows = vocabulary.where(F.col("count") >= least).toArrow()
    words = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, counts = words[order], rows["count"].to_numpy()[order]
    classes = build_classes(np.concatenate([[tokens - counts.sum() + 1], counts]).astype(np.int64))
    model = Model(words, counts, classes, np.zeros(1 << settings.weight_bits, dtype=np.float32), tokens, types)
    for number in range(settings.rounds):
        share = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(settings.rounds)) == number)
        shared = spark.sparkContext.broadcast(model)
        found = _gradient(share, shared).toArrow()
        if found.num_rows:
            values = np.column_stack([column.to_numpy() for column in found.columns[1:]])
            steps = settings.rate * values[:, :ROW] / (values[:, ROW:] + settings.prior)
            weights = model.weights.reshape(-1, ROW).copy()
            weights[found["place"].to_numpy()] += np.clip(steps, -settings.longest, settings.longest)
            model = model._replace(weights=weights.ravel())
        shared.unpersist()
    return model, min(0.95, (once + 0.5) / (once + 2 * twice + 1))


def score_texts(docs: DataFrame, training: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score (doc_id, text) with a model of the training texts (same columns).

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one
    unigrams) and score, both log10 probabilities of the whole text. A null text counts as empty:
    it is the END token alone. Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/language-model-{uuid.uuid4().hex}"
    docs, training = (df.select(F.col("doc_id").cast("long"), "text") for df in (docs, training))
    count_words(training).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.schema("word bigint, count bigint").parquet(f"{folder}/vocabulary")
    model, discount = train(training, vocabulary, settings)
    shared = spark.sparkContext.broadcast(model)
    total = model.tokens + model.types + 1

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in chunks(batch.column(1)):
            tokens, per_text = token_hashes(part)
            counts, leaves = _find(model, tokens)
            features = contexts(tokens, per_text)
            own = np.concatenate([
                log_chances(model.classes, model.weights, leaves[at: at + SLICE], features[:, at: at + SLICE])
                for at in range(0, len(tokens), SLICE)
            ])
            known = leaves > 0
            base = np.where(known, np.log10((counts + 1) / total), 0.0)
            firsts = np.cumsum(per_text) - per_text
            sums = lambda values: pa.array(np.add.reduceat(values, firsts))
            cuts = np.concatenate([[0], np.add.reduceat(~known, firsts, dtype=np.int64).cumsum()]).astype(np.int32)
            rare = pa.ListArray.from_arrays(cuts, pa.array(tokens[~known].view(np.int64)))
            ids = batch.column(0)[part.first: part.first + len(part)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(per_text), sums(known.astype(np.int64)), sums(base), sums(own), rare],
                names=["doc_id", "n_tokens", "n_frequent", "base", "own", "rare"],
            )

    schema = "doc_id bigint, n_tokens bigint, n_frequent bigint, base double, own double, rare array<bigint>"
    map_batches(docs, score, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores")
    scores = spark.read.schema(f"{schema}, row bigint").parquet(f"{folder}/scores")
    least = max(2, math.ceil(model.tokens / settings.frequent))
    rare_tokens = float(model.tokens - model.counts.sum())
    others = vocabulary.where(F.col("count") < least).select("word", "count")
    rare_types = others.count()
    count = F.coalesce("count", F.lit(0))
    mass = F.when(count > 0, count - discount).otherwise(discount * rare_types + 1) / (rare_tokens + 1)
    rest = scores.select("row", F.explode("rare").alias("word")).join(others, "word", "left").groupBy("row").agg(
        F.sum((count > 0).cast("long")).alias("known"), F.sum(F.log10((count + 1) / total)).alias("more_base"),
        F.sum(F.log10(mass)).alias("more"),
    )
    zero = F.lit(0)
    return scores.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
        (F.col("own") + F.coalesce("more", zero)).alias("score"),
    )


def run_language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = fold(7) == 2
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

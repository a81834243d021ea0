"""Classes, gradients and held-out scores of the language model. All texts are made up."""

import random

import numpy as np
import pytest

from scanmart.llm import language_model
from scanmart.llm.language_model import FEATURE_KINDS, Model, build_classes, log_chances


def random_weights(bits=10, seed=1):
    return np.random.default_rng(seed).normal(0, 2, 1 << bits).astype(np.float32)


@pytest.mark.parametrize("counts", [[1], [1, 1], [5, 5, 5], [900, 1, 1, 1], list(range(1, 200)), [7] * 65])
def test_chances_of_all_words_sum_to_one(counts):
    """After any context; without trained weights they are the words' shares of the tokens."""
    counts = np.array(counts)
    classes, leaves = build_classes(counts), np.arange(len(counts))
    for context in range(3):
        features = np.tile(np.arange(FEATURE_KINDS, dtype=np.uint64)[:, None] + np.uint64(context), len(counts))
        assert np.isclose((10 ** log_chances(classes, random_weights(), leaves, features)).sum(), 1, atol=1e-4)
    shares = 10 ** log_chances(classes, np.zeros(1 << 10, dtype=np.float32), leaves, features)
    assert np.allclose(shares, counts / counts.sum(), rtol=1e-4)


def test_summed_gradient_equals_numeric_one(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices("abcdef", k=40)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    vocabulary = sorted((row.word % 2**64, row["count"]) for row in language_model.count_words(docs).collect())
    words, counts = np.array([w for w, _ in vocabulary], dtype=np.uint64), np.array([c for _, c in vocabulary])
    classes = build_classes(np.concatenate([[1], counts]))
    weights = random_weights(8) / 4
    model = Model(words, counts, classes, weights, int(counts.sum()), len(words))
    found = language_model._gradient(docs, spark.sparkContext.broadcast(model)).collect()
    slopes = {row.place * language_model.ROW + i: row[f"g{i}"] for row in found for i in range(language_model.ROW)}

    def likelihood(weights):
        total = 0.0
        for text in texts:
            part = next(language_model.chunks(language_model.pa.array([text])))
            tokens, per_text = language_model.token_hashes(part)
            leaves = np.searchsorted(words, tokens) + 1
            total += log_chances(classes, weights, leaves, language_model.contexts(tokens, per_text)).sum()
        return total * np.log(10)

    for place in sorted(slopes, key=lambda p: -abs(slopes[p]))[:5]:
        up, down = weights.astype(np.float64), weights.astype(np.float64)
        up[place] += 1e-3
        down[place] -= 1e-3
        assert np.isclose((likelihood(up) - likelihood(down)) / 2e-3, slopes[place], rtol=0.02, atol=0.02)


def test_held_out_texts_score_higher_with_context(spark):
    """Each word mostly decides the next, so word frequencies alone predict texts badly."""
    rnd = random.Random(4)

    def text():
        at, out = rnd.randrange(50), []
        for _ in range(100):
            out.append(f"w{at}")
            at = (at * 7 + 3) % 50 if rnd.random() < 0.9 else rnd.randrange(50)
        return " ".join(out)

    docs = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    rows = language_model.score_texts(docs.where("doc_id >= 200"), docs.where("doc_id < 200")).collect()
    score, base, tokens = (sum(row[name] for row in rows) for name in ("score", "base_score", "n_tokens"))
    assert len(rows) == 100 and (score - base) / tokens > 0.5

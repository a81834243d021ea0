"""Periodic runs against a plain search. All texts are made up."""

import random

import pyarrow as pa

from scanmart.llm import periodic_runs
from scanmart.llm.texts import chunks, hash_words


def plain_runs(words):
    """(start, length, period) of all runs, lag by lag."""
    count, found = len(words), {}
    for lag in range(1, count // 4 + 1):
        at = 0
        while at + lag < count:
            end = at
            while end + lag < count and words[end] == words[end + lag]:
                end += 1
            if end - at + lag >= max(6, 4 * lag):
                found.setdefault((at, end + lag), lag)
            at = max(end, at + 1)
    return sorted(((start, end - start, lag) for (start, end), lag in found.items()), key=lambda r: (r[0], r[2]))


def looped_words(rnd):
    count, pool = rnd.randrange(1, 600), rnd.choice([1, 2, 3, 50])
    words = [f"w{rnd.randrange(pool)}" for _ in range(count)]
    for _ in range(rnd.randrange(4)):
        start = rnd.randrange(count)
        period = 1 + rnd.randrange(max(1, (count - start) // 3))
        for i in range(start + period, rnd.randrange(start, count + 1)):
            words[i] = words[i - period]
    return words


def test_runs_equal_a_plain_search(spark):
    rnd = random.Random(11)
    texts = [looped_words(rnd) for _ in range(400)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a", "b"] * 3]
    docs = spark.createDataFrame([(i, "  ".join(t) + "\n", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in periodic_runs.periodic_runs(docs.repartition(3)).collect():
        words = texts[row.doc_id]
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_do_not_cross_texts():
    words = hash_words(next(chunks(pa.array(["a a a", "a a a", None, "a a a a a a"]))))
    text, runs = periodic_runs.text_runs(words)
    assert text.tolist() == [3] and runs.tolist() == [[0, 6, 1]]


def test_long_periods_in_a_very_long_text():
    rnd = random.Random(5)
    cycle = [f"w{rnd.randrange(10**6)}" for _ in range(30_011)]
    words = ["start"] + cycle * 5 + ["end"]
    _, runs = periodic_runs.text_runs(hash_words(next(chunks(pa.array([" ".join(words)])))))
    assert runs.tolist() == [[1, 5 * 30_011, 30_011]]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, " \n "), (2, "x " * 9)], "doc_id long, text string")
    found = periodic_runs.summarize_runs(periodic_runs.periodic_runs(docs)).select("doc_id", "n_runs", "start", "length", "exponent_milli").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 0, None, None, None), (1, 0, None, None, None), (1, 0, None, None, None), (2, 1, 0, 9, 9000)], key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).isEmpty()

"""Word statistics, secret spans and base scores against plain versions. All texts are made up."""

import math
import random
import re
from collections import Counter

from scanmart.llm import fingerprints, language_model, quality, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed, count):
    rnd, texts = random.Random(seed), [None, "", " \n\t ", "one"]
    pool = ["the", "The", "a", "né", "x|y", "#", "***", "\n", "\n", "data", "\xa0", "line", "end.", "\x0b"]
    for _ in range(count):
        part = [rnd.choice(pool) for _ in range(rnd.randrange(1, 80))]
        texts.append(" ".join(part * rnd.choice([1, 1, 2]) + [f"w{rnd.randrange(99)}" for _ in range(rnd.randrange(90))]))
    return texts


def test_word_statistics_equal_plain_ones(spark):
    texts = made_up_texts(1, 200)
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.judge_documents(docs.repartition(3), quality.Limits(max_documents=10**9)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[k: k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + n for k, window in enumerate(windows) if times[window] > 1 for n in range(8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated), failed, not failed)


def test_lines_shared_by_documents_of_a_host_are_counted_exactly(spark):
    """A line goes if more than two different documents of its host hold it."""
    rnd = random.Random(3)
    shared = [f"Shared line number {k}" for k in range(12)]
    rows = [(i, "\n".join(rnd.sample(shared, 4) + [" ".join(f"w{i}x{k}" for k in range(30))]), f"h{i % 3}") for i in range(24)]
    found = quality.filter_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), quality.Limits(max_documents=2))
    holders = Counter((host, line) for _, text, host in rows for line in text.split("\n"))
    expected = {i: "\n".join(line for line in text.split("\n") if holders[host, line] <= 2) for i, text, host in rows}
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_plain_secret_spans_are_all_found():
    rnd, lower = random.Random(5), {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    parts = ["password", "ToKen", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "abc", "Zz9/+", "AKIA", "0123456789ABCDEF", "deadbeef01", "é", "\n"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(30)))
        expected = []
        for m in re.finditer(r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)", text.translate(lower)):
            expected += [("assign", *m.span())] if len(m[2]) >= 6 else []
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        found = [(kind, start, end) for start, kind, end in secrets.find_secrets(text) if kind in ("assign", "access", "hex")]
        assert sorted(found) == sorted(expected), text


def test_base_scores_equal_plain_ones(spark):
    texts = made_up_texts(7, 120)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = lambda text: [w.translate({ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}) for w in WORD.findall(text or "")] + [None]
    counts = Counter(token for i, text in enumerate(texts) if i % 3 for token in split(text))
    total, kinds = sum(counts.values()), len(counts)
    for row in language_model.score_texts(docs, docs.where("doc_id % 3 <> 0")).collect():
        tokens = split(texts[row.doc_id])
        expected = sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)


def test_fingerprints_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "x\ny", "c"), (3, "y\nx", "c"), (None, "long " * 100_000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = docs.select("doc_id", "fingerprint", fingerprints.fingerprint("text").alias("print")).collect()
    assert found[0].print == found[1].print != found[2].print == found[3].print and found[4].fingerprint == "d"
    assert docs.limit(0).select(fingerprints.fingerprint("text")).isEmpty()

"""License scan against a plain search and a plain similarity join. All texts are made up."""

import random
import re

import pytest

from scanmart.llm import licenses

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def split(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    pool = ["the", "license", "mit", "cc", "by", "of", "gnu", "general", "public", "apache", "é", "software", "permission"]
    texts = [None, "", " ... ", "MIT license", "the MIT\nLicense, mit-license; submit license", "CC BY-NC 4.0, licensed under CC BY-NC"]
    for _ in range(150):
        words = [rnd.choice(pool) for _ in range(rnd.randrange(1, 60))]
        notice = rnd.choice(list(licenses.NOTICES.values())).split()
        cut = [w for w in notice if rnd.random() > rnd.choice([0, 0.1, 0.3])]
        texts.append(" ".join(words[:20] + cut + words[20:]))
    return list(enumerate(texts)) + [(3, "MIT license"), (None, "mit license")]


def test_phrases_equal_a_plain_search(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, matches string, n_words int")
    found = licenses.summarize_licenses(licenses.find_licenses(docs.repartition(3))).collect()
    expected = []
    for i, text in rows:
        words, places, labels = split(text), [], set()
        for label, phrase in licenses.PHRASES.items():
            phrase = phrase.split()
            for at in range(len(words)):
                if words[at: at + len(phrase)] == phrase:
                    places.append(at)
                    labels.add(label)
        expected.append((i, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))))
    key = lambda row: tuple((v is not None, v) for v in row)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(expected, key=key)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in found)


def test_notices_equal_a_plain_similarity_join(spark, rows):
    """Every window that holds enough of a notice's words is reported, and no other."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").where("doc_id <> 3")
    found = set()
    for row in licenses.find_licenses(docs, phrases={}, threshold=0.8).collect():
        found |= {(row.doc_id, m.label, m.first_word, m.last_word, round(m.share, 9)) for m in row.matches}
    notices = {label: split(text) for label, text in licenses.NOTICES.items()}
    stride = {}
    for words in notices.values():
        size = len(words).bit_length()
        stride[size] = max(stride.get(size, 0), len(words))
    expected = set()
    for i, text in rows:
        words = split(text)
        for label, notice in notices.items():
            step = stride[len(notice).bit_length()]
            for begin in range(0, len(words) + 1, step) if i not in (3, None) else ():
                own = [at for at in range(begin, min(begin + 2 * step, len(words))) if words[at] in notice]
                share = len({words[at] for at in own}) / len(set(notice))
                if share >= 0.8 - 1e-12:
                    expected.add((i, label, own[0], own[-1], round(share, 9)))
    assert expected and found == expected


def test_templates_are_checked(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(empty).isEmpty()
    with pytest.raises(ValueError):
        licenses.find_licenses(empty, phrases={"none": "..."})


def test_notice_in_a_very_long_text(spark):
    words = ["word"] * 200_000
    words[150_000:150_000] = split(licenses.NOTICES["mit"])
    row = licenses.find_licenses(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert {(m.label, m.first_word) for m in row.matches} == {("mit", 150_000)}

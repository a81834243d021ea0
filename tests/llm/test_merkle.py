"""Merkle manifest against a plain tree. All rows are made up."""

import hashlib

import pytest

from scanmart.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i: i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_path(levels, place):
    steps = []
    for level in levels[:-1]:
        begin = place // 8 * 8
        steps.append(("".join(level[begin:place]), "".join(level[place + 1: begin + 8])))
        place //= 8
    return steps


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 8, "de": 1}, {"en": 130, "é": 65, "zz": 2} | {f"g{i}": 1 for i in range(9)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i, f"text {i % 5}" if i % 7 else None, lang, "old") for lang, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, root string").repartition(3)
    found = merkle.merkle_manifest(table.withColumn("leaf", merkle.row_digest("doc_id", "text", "lang")), "lang", ["doc_id"], "leaf")
    assert found.columns == ["doc_id", "text", "lang", "leaf", "subroot", "root", "path"]
    groups = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [plain_levels([sha("".join(map(written, row[:3]))) for row in rows if row[2] == lang]) for lang in groups]
    last = plain_levels([levels[-1][0] for levels in trees])
    checked = found.select("*", merkle.folded("leaf").alias("again"), merkle.folded(merkle.row_digest("doc_id")).alias("other"), merkle.path_digest().alias("proof"))
    for row in checked.collect():
        place = groups.index(row.lang)
        path = plain_path(trees[place], row.doc_id) + plain_path(last, place)
        assert [tuple(step) for step in row.path] == path
        assert (row.leaf, row.subroot, row.root) == (trees[place][0][row.doc_id], trees[place][-1][0], last[-1][0])
        assert row.again == row.root != row.other
        assert row.proof == sha("".join(left + right for left, right in path))
    assert found.count() == len(rows)


def test_repeated_and_null_rows_are_leaves_too(spark):
    rows = [(1, "a", "en"), (1, "a", "en"), (1, "b", "en"), (None, None, "en"), (None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("leaf", merkle.row_digest("doc_id", "text"))
    found = merkle.merkle_manifest(table, "lang", ["doc_id"], "leaf").withColumn("again", merkle.folded("leaf")).collect()
    assert len(found) == 5 and all(r.again == r.root for r in found)
    assert merkle.merkle_manifest(table.limit(0), "lang", ["doc_id"], "leaf").isEmpty()


def test_different_rows_are_written_differently(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), ("-", None), (None, None)]
    assert spark.createDataFrame(rows, "a string, b string").select(merkle.row_digest("a", "b")).distinct().count() == len(rows)

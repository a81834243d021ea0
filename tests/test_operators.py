"""Operators against brute-force versions on small made-up rows, odd rows included."""

import datetime as dt
import random
from pyspark.sql import functions as F

from scanmart.operators.graph import connected_components
from scanmart.operators.numbering import number_rows

UTC = dt.timezone.utc


def _scan_rows(n=400, keys=4, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i in range(n):
        k = 0 if rnd.random() < 0.5 else rnd.randrange(1, keys)  # one hot key
        # Many equal starts (ties broken by id) and starts right at bucket edges.
        minutes = rnd.choice([0, 60, 120, rnd.randrange(0, 600)])
        v = rnd.choice([None, rnd.randrange(100)])
        rows.append((i, k, base + dt.timedelta(minutes=minutes), v))
    return rows


def test_number_rows_is_dense_and_ordered(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, "2024-01-01", "2024-01-02"]), rnd.randrange(5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "d string, x long")
    order = [F.asc_nulls_last("d"), F.asc_nulls_last("x")]
    out = number_rows(df, order, "id").orderBy("id").collect()
    assert [r["id"] for r in out] == list(range(1, 301))
    keys = [((r["d"] is None, r["d"] or ""), r["x"]) for r in out]
    assert keys == sorted(keys)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randrange(30), rnd.randrange(80)) for _ in range(70)] + [(99, 500), (98, 500), (98, 501)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for g, n in edges:
        find(n)
        groups.setdefault(g, []).append(n)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {n: find(n) for n in parent}
    smallest = {}
    for n, root in want.items():
        smallest[root] = min(smallest.get(root, n), n)
    want = {n: smallest[r] for n, r in want.items()}
    df = spark.createDataFrame(edges, "group long, node long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want

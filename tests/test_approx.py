"""Approximate queries stay within their error bounds of exact answers; clusters equal a
union-find over the same memberships."""

import math

from pyspark.sql import functions as F

from scanmart.config import use_utc
from scanmart.plans import accounts, pull_requests, scans
from scanmart.sources import Extracts
from tests.oracle import duck_rows


def test_daily_active_repositories_within_six_percent(spark, sf01):
    use_utc(spark)
    got = {r["day"]: (r["repositories"], r["scans"]) for r in scans.run_approx_daily_active_repositories(spark, sf01).collect()}
    exact = duck_rows(sf01, """
        SELECT CAST(timezone('UTC', started_on) AS DATE) AS day, count(DISTINCT repository_id), count(*)
        FROM scan_history WHERE started_on IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    for day, repos, rows in exact:
        est, n = got[__import__("datetime").date.fromisoformat(day)]
        assert n == rows
        assert abs(est - repos) <= 0.06 * repos


def test_duration_quantiles_rank_error(spark, sf01):
    use_utc(spark)
    s = Extracts(spark, sf01)["scan_history"].distinct().where(
        "started_on IS NOT NULL AND ended_on IS NOT NULL AND ended_on >= started_on"
    )
    durations = {}
    for r in s.select(
        F.trunc(F.to_date("started_on"), "month").alias("m"),
        (F.col("ended_on").cast("double") - F.col("started_on").cast("double")).alias("d"),
    ).collect():
        durations.setdefault(r["m"], []).append(r["d"])
    got = scans.run_approx_scan_duration_quantiles(spark, sf01).collect()
    assert {r["month"] for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r["month"]])
        n = len(values)
        assert r["scans"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_top_failure_messages_are_exact_top_k(spark, sf01):
    use_utc(spark)
    got = [(r["message"], r["estimated_count"]) for r in pull_requests.run_approx_top_failure_messages(spark, sf01).collect()]
    exact = duck_rows(sf01, """
        SELECT json_extract_string(meta, '$.message') AS m, count(*) AS c FROM pr_queue
        WHERE status = 'FAIL' AND json_extract_string(meta, '$.message') IS NOT NULL
        GROUP BY 1 ORDER BY c DESC, m LIMIT 10""")
    assert [c for _, c in got] == [c for _, c in exact]
    counts = dict(exact)
    assert all(counts.get(m, c) == c for m, c in got)


def test_account_clusters_match_union_find(spark, sf01):
    use_utc(spark)
    got = {r["user_id"]: (r["component"], r["size"]) for r in accounts.run_account_link_components(spark, sf01).collect()}
    groups = {}
    for org, user in duck_rows(sf01, "SELECT id, unnest(members).user_id FROM organizations"):
        if user is not None:
            groups.setdefault(org, []).append(user)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        for m in members:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {u: find(u) for u in list(parent)}
    size = {}
    for root in roots.values():
        size[root] = size.get(root, 0) + 1
    assert got == {u: (r, size[r]) for u, r in roots.items()}

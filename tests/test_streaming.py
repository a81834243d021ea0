"""Streaming jobs: results equal the batch query, and a restart on the same checkpoint
neither loses nor double-counts rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from scanmart.config import use_utc
from scanmart.operators.ownership import ownership
from scanmart.plans.reports import stuck_scans
from scanmart.sources import Extracts
from scanmart.sources.extracts import raw_schema
from scanmart.streaming import jobs
from tests.tables import write_extracts


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _arriving(spark, source, table, split, static=()):
    """A folder where ``table`` first holds the rows before ``split`` and later the rest;
    ``static`` tables are copied whole."""
    folder = tempfile.mkdtemp(prefix="scanmart-stream-src-")
    for name in static:
        Extracts(spark, source)[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    df = Extracts(spark, source)[table]
    path = os.path.join(folder, f"{table}.parquet")
    df.where(split).coalesce(1).write.parquet(path)
    return folder, path, df.where(~split | split.isNull())


def test_scan_status_counts_restart(spark, odd):
    use_utc(spark)
    folder, path, rest = _arriving(spark, odd, "scan_history", F.col("id") < 500)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))
    jobs.stream_scan_status_counts(spark, folder, paths)
    rest.coalesce(1).write.mode("append").parquet(path)
    got = jobs.stream_scan_status_counts(spark, folder, paths)
    want = Extracts(spark, odd)["scan_history"].where("started_on is not null").groupBy(
        F.date_trunc("hour", "started_on").alias("window_start"), "status"
    ).agg(F.count(F.lit(1)).alias("scans"))
    _same(got, want)


def test_account_deletions_drop_repeats(spark, odd):
    use_utc(spark)
    folder, path, rest = _arriving(spark, odd, "event_log", F.col("id") % 2 == 0)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))
    jobs.stream_account_deletions(spark, folder, paths)
    rest.coalesce(1).write.mode("append").parquet(path)
    got = jobs.stream_account_deletions(spark, folder, paths)
    events = Extracts(spark, odd)["event_log"].where("event_type = 'ACCOUNT_DELETED'")
    assert got.count() == events.select("id").distinct().count()
    assert got.select("event_id").distinct().count() == got.count()


def test_stuck_alerts_equal_report(spark, sf001):
    use_utc(spark)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))
    got = jobs.stream_stuck_scan_alerts(spark, sf001, paths)
    report = stuck_scans(Extracts(spark, sf001)).select(
        "scan_id", "repository_uid", "module_name", "status", "started_on", "updated_on",
        "organization_slug", "tenant_uid", "scan_age",
    )
    as_text = got.select(
        "scan_id", "repository_uid", "module_name", "status",
        F.concat(F.col("started_on").cast("string"), F.lit("+00")).alias("started_on"),
        F.concat(F.col("updated_on").cast("string"), F.lit("+00")).alias("updated_on"),
        "organization_slug", "tenant_uid", "scan_age",
    )
    _same(as_text, report)


def test_pr_failures_equal_batch(spark, odd):
    use_utc(spark)
    folder, path, rest = _arriving(
        spark, odd, "pr_queue", F.col("id") % 2 == 0, ("repositories", "organizations", "tenants")
    )
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))
    jobs.stream_pr_failures(spark, folder, paths)
    rest.coalesce(1).write.mode("append").parquet(path)
    got = jobs.stream_pr_failures(spark, folder, paths)
    x = Extracts(spark, odd)
    own = ownership(x).select("repository_uid", "organization_slug", "tenant_uid")
    want = x["pr_queue"].where("status = 'FAIL'").join(own, "repository_uid").select(
        "id", "review_request_id", "tenant_uid", F.col("organization_slug").alias("organization"),
        "repository_uid", "created_on", F.get_json_object("meta", "$.message").alias("reason"),
    )
    _same(got, want)


def test_invalid_deletion_json_stops_stream(spark):
    use_utc(spark)
    import datetime as dt
    import pytest
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up events: one deletion with broken JSON, one other event with broken JSON.
    folder = write_extracts(spark, {"event_log": [(1, "ACCOUNT_DELETED", "{broken", t), (2, "PLAN_CHANGED", "{x", t)]})
    with pytest.raises(Exception):
        jobs.stream_account_deletions(spark, folder, jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-")))
    ok = write_extracts(spark, {"event_log": [(2, "PLAN_CHANGED", "{x", t)]})
    assert jobs.stream_account_deletions(spark, ok, jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))).count() == 0


def test_pr_latency_whichever_stream_is_ahead(spark):
    """Made-up pull requests: attempts arrive before, with and after them, in several runs."""
    use_utc(spark)
    t = lambda hour, minute=0, day=1: dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc)
    pr = lambda i, at: (i, f"{i}", at, f"r-{i}")
    attempt = lambda i, at: (90 + i, i, "r", "SUCCESS", None, at, "s", "a", "b", None)
    steps = [
        {"pr_queue": [attempt(1, t(9, 30)), attempt(2, t(8))]},
        {"review_requests": [pr(1, t(9)), pr(2, t(9)), pr(3, t(9))]},
        {"pr_queue": [attempt(1, t(9, 10)), attempt(3, t(9, day=2)), attempt(1, t(9, 10)), attempt(2, t(9, 1, day=2))]},
    ]
    folder = write_extracts(spark, {})
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))
    for tables in steps:
        for name, rows in tables.items():
            spark.createDataFrame(rows, raw_schema(name)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        found = jobs.stream_pr_latency(spark, folder, paths)
    assert sorted((r["id"], r["repository_uid"], r["wait_seconds"]) for r in found.collect()) == [(1, "r-1", 600.0), (3, "r-3", 86400.0)]


def test_pr_latency_drops_old_state(spark):
    """Made-up pull requests over many days: with a short delay, state does not pile up."""
    use_utc(spark)
    folder = write_extracts(spark, {})
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))
    for day in range(1, 9):
        at = dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)
        requests = [(day * 100 + i, "1", at, "r") for i in range(20)]
        attempts = [(0, i, "r", "FAIL", None, at + dt.timedelta(hours=1), "s", "a", "b", None) for i, *_ in requests]
        spark.createDataFrame(requests, raw_schema("review_requests")).coalesce(1).write.mode("append").parquet(f"{folder}/review_requests.parquet")
        spark.createDataFrame(attempts, raw_schema("pr_queue")).coalesce(1).write.mode("append").parquet(f"{folder}/pr_queue.parquet")
        found = jobs.stream_pr_latency(spark, folder, paths, delay_days=1)
    assert found.count() == 160
    kept = spark.read.format("statestore").option("joinSide", "left").load(paths.checkpoint)
    assert 0 < kept.count() <= 80

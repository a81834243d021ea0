"""Mart refresh, resume, table creation and report bundles."""

import os
import tempfile

import pytest

from scanmart.config import DEFAULT_CONFIG, use_utc
from scanmart.plans import pipelines
from scanmart.plans.mart import LOADS
from scanmart.schemas import mart_schema
from scanmart.sinks import SnapshotStore
from scanmart.sinks.snapshots import new_run_id
from scanmart.sources import Extracts
from tests.tables import write_extracts


def _store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="scanmart-mart-"))


def test_refresh_publishes_every_table_with_its_schema(spark, sf001):
    use_utc(spark)
    store = _store(spark)
    out = {r["table"]: (r["status"], r["rows"]) for r in pipelines.refresh_mart(Extracts(spark, sf001), store).collect()}
    assert set(out) == set(LOADS)
    assert all(s == "ok" for s, _ in out.values())
    for table in LOADS:
        df = store.read(table, mart_schema(table))
        assert [f.name for f in df.schema] == [f.name for f in mart_schema(table)]
        assert df.count() == out[table][1]
        assert df.where("last_job_date <> timestamp_ntz'2024-01-26 12:00:00'").count() == 0


def test_failed_load_keeps_previous_snapshot(spark, sf001):
    use_utc(spark)
    store = _store(spark)
    good = Extracts(spark, sf001)
    pipelines.refresh_mart(good, store, tables=["tenant", "language"])
    before = store.read("tenant").count()
    # A made-up tenant whose uid breaks the 50-character limit.
    bad = write_extracts(spark, {"tenants": [(1, "u" * 51, None, None, "s", False, "cloud", [])]})
    with pytest.raises(pipelines.RunFailed) as err:
        pipelines.refresh_mart(Extracts(spark, bad), store, tables=["tenant", "language"])
    outcome = {r["table"]: r["status"] for r in err.value.outcomes.collect()}
    assert outcome == {"tenant": "failed", "language": "ok"}
    assert store.read("tenant").count() == before
    assert store.read("language").count() == 0


def test_resume_equals_uninterrupted_refresh(spark, sf001):
    use_utc(spark)
    extracts = Extracts(spark, sf001)
    store = _store(spark)
    run_id = new_run_id(DEFAULT_CONFIG.as_of)
    pipelines.refresh_mart(extracts, store, run_id=run_id, tables=pipelines.MART_ORDER[:4])
    out = pipelines.resume_refresh_mart(extracts, store, run_id).collect()
    assert sum(r["reused"] for r in out) == 4 and all(r["status"] == "ok" for r in out)
    again = pipelines.resume_refresh_mart(extracts, store, run_id).collect()
    assert all(r["reused"] for r in again)
    whole = _store(spark)
    pipelines.refresh_mart(extracts, whole)
    for table in LOADS:
        a, b = store.read(table), whole.read(table)
        if table == "deleted_account_details":
            a, b = a.drop("id"), b.drop("id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_create_mart_tables_is_idempotent_and_keeps_rows(spark, sf001):
    use_utc(spark)
    store = _store(spark)
    pipelines.refresh_mart(Extracts(spark, sf001), store, tables=["user"])
    users = store.read("user").count()
    first = pipelines.create_mart_tables(spark, store).collect()
    second = pipelines.create_mart_tables(spark, store).collect()
    assert first == second and len(first) == sum(len(mart_schema(t)) for t in LOADS)
    assert store.read("user").count() == users
    assert store.read("tenant").count() == 0
    nullable = {(r["table"], r["column"]): r["nullable"] for r in first}
    assert nullable[("review_request", "review_request_id")] is False
    assert nullable[("user", "email")] is True


def test_queue_bundle_is_dated_with_headers_and_order(spark, sf001):
    use_utc(spark)
    root = tempfile.mkdtemp(prefix="scanmart-bundle-")
    out = {r["report"]: r["rows"] for r in pipelines.queue_health_reports(Extracts(spark, sf001), root).collect()}
    assert set(out) == set(pipelines.QUEUE_SHEETS)
    dated = os.path.join(root, "2024-01-26")
    manifest = spark.read.json(os.path.join(dated, "_manifest")).collect()
    assert {r["report"] for r in manifest} == set(pipelines.QUEUE_SHEETS)
    stuck = next(r for r in manifest if r["report"] == "Full Scan stuck Details")
    exported = spark.read.option("header", True).csv(stuck["folder"])
    assert "scan_age" in exported.columns and exported.count() == out["Full Scan stuck Details"]
    parts = sorted(f for f in os.listdir(stuck["folder"]) if f.startswith("part-"))
    updated = []
    for part in parts:
        updated += [r["updated_on"] for r in spark.read.option("header", True).csv(os.path.join(stuck["folder"], part)).collect()]
    nulls = [u for u in updated if u is None]
    assert updated == nulls + sorted((u for u in updated if u is not None), reverse=True)


def test_daily_run_reports_enabled_jobs(spark, sf001):
    use_utc(spark)
    extracts = Extracts(spark, sf001)
    mart_root = tempfile.mkdtemp(prefix="scanmart-mart-")
    bundles = tempfile.mkdtemp(prefix="scanmart-bundle-")
    out = pipelines.daily_report_run(
        extracts, mart_root, bundles, enabled=("refresh_mart", "usage_reports", "queue_health_reports")
    ).collect()
    assert [(r["job"], r["status"], r["outputs"]) for r in out] == [
        ("refresh_mart", "ok", 14), ("usage_reports", "ok", 4), ("queue_health_reports", "ok", 4)
    ]
    only = pipelines.daily_report_run(extracts, mart_root, bundles).collect()
    assert [(r["job"], r["outputs"]) for r in only] == [("queue_health_reports", 4)]


def test_refreshing_twice_equals_refreshing_once(spark, sf001):
    use_utc(spark)
    extracts = Extracts(spark, sf001)
    store = _store(spark)
    first_run = new_run_id(DEFAULT_CONFIG.as_of)
    pipelines.refresh_mart(extracts, store, run_id=first_run)
    first = {t: store.read(t, run_id=first_run) for t in LOADS}
    pipelines.refresh_mart(extracts, store)
    for table in LOADS:
        a, b = first[table], store.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

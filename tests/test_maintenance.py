"""Incremental loads, keyed merges and snapshot diffs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from scanmart.config import RunConfig, use_utc
from scanmart.plans import maintenance
from scanmart.plans.mart import Mart, load_repository_scan_history
from scanmart.plans.pipelines import published_mart
from scanmart.sinks import SnapshotStore
from scanmart.sources import Extracts
from tests.tables import write_extracts

UTC = dt.timezone.utc


def _store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="scanmart-state-"))


def test_incremental_load_appends_once_and_survives_a_stop(spark, odd):
    use_utc(spark)
    extracts = Extracts(spark, odd)
    store = _store(spark)
    distinct = extracts["scan_history"].distinct().count()
    # A stopped run: its batch was written but never published.
    store.write("repository_scan_history", extracts["scan_history"].limit(5), "stopped")
    first = maintenance.incremental_scan_history_load(extracts, store).first()
    assert (first["appended"], first["total"]) == (distinct, distinct)
    second = maintenance.incremental_scan_history_load(extracts, store).first()
    assert (second["appended"], second["total"]) == (0, distinct)


def test_incremental_load_after_refreshes_adds_only_new_rows(spark, sf001):
    use_utc(spark)
    extracts, store = Extracts(spark, sf001), _store(spark)
    for run in ("one", "two"):
        path, rows = store.write("repository_scan_history", load_repository_scan_history(extracts), run)
        store.publish([("repository_scan_history", run, path, rows)], "")
    # A made-up scan that no earlier load has seen.
    t = dt.datetime(2024, 1, 20, tzinfo=UTC)
    folder = write_extracts(spark, {"scan_history": [(10**9, "scn_new", 1, t, t, "DONE", "SUCCESS", True)]})
    for appended in (1, 0):
        outcome = maintenance.incremental_scan_history_load(Extracts(spark, folder), store).first()
        assert (outcome["scanned"], outcome["appended"], outcome["total"]) == (1, appended, rows + 1)
        assert published_mart(store)["repository_scan_history"].count() == rows + 1
    assert [r["path"] for r in store.expired().collect()] == [store.latest_path("repository_scan_history", "one")]
    assert store.current("repository_scan_history")[-1]["mark"] == '[1000000000, "2024-01-20 00:00:00"]'


def test_upsert_repositories_actions(spark, sf001):
    use_utc(spark)
    store = _store(spark)
    extracts = Extracts(spark, sf001)
    first = {r["action"] for r in maintenance.upsert_repositories(extracts, store).collect()}
    assert first == {"insert"}
    assert {r["action"] for r in maintenance.upsert_repositories(extracts, store).collect()} == {"same"}
    # A made-up extract: one repository renamed, one new, the rest missing.
    t = dt.datetime(2022, 1, 1, tzinfo=UTC)
    current = store.read("repository").where("id in (1, 2)").collect()
    changed = [(r["id"], r["organization_id"], r["uid"], r["name"] + "-renamed" if r["id"] == 1 else r["name"],
                r["has_snapshot"], r["created_dt"], r["updated_dt"], r["is_deleted"], r["repo_meta"], r["type"], [])
               for r in current]
    changed.append((10_000, 1, "r-new", "new", False, t, None, False, None, "github", []))
    folder = write_extracts(spark, {"repositories": changed})
    later = RunConfig(as_of=dt.datetime(2024, 2, 1, tzinfo=UTC))
    actions = {r["id"]: r["action"] for r in maintenance.upsert_repositories(Extracts(spark, folder), store, later).collect()}
    assert actions == {1: "update", 2: "same", 10_000: "insert"}
    merged = store.read("repository")
    assert merged.count() == extracts["repositories"].count() + 1
    stamps = {r["id"]: r["last_job_date"].date() for r in merged.where("id in (1, 2, 10000)").collect()}
    assert stamps == {1: dt.date(2024, 2, 1), 2: dt.date(2024, 1, 26), 10_000: dt.date(2024, 2, 1)}


def test_pr_state_merge_is_idempotent_and_order_free(spark, odd):
    use_utc(spark)
    rows = Extracts(spark, odd)["pr_queue"]
    a, b = rows.where(F.col("id") % 2 == 0), rows.where(F.col("id") % 2 == 1)
    once = maintenance.latest_pr_states(rows)
    ab = maintenance.latest_pr_states(maintenance.latest_pr_states(a).unionByName(b))
    ba = maintenance.latest_pr_states(b.unionByName(maintenance.latest_pr_states(a)))
    twice = maintenance.latest_pr_states(once.unionByName(rows))
    for other in (ab, ba, twice):
        assert once.exceptAll(other).count() == 0 and other.exceptAll(once).count() == 0
    assert once.count() == rows.select("id").distinct().count()


def test_snapshot_diff_counts_multisets(spark, sf001):
    use_utc(spark)
    extracts = Extracts(spark, sf001)
    newer = Mart.built_from(extracts)
    older = Mart(lambda t: newer[t].where("id % 3 <> 0") if t == "user" else newer[t])
    out = {r["table"]: r for r in maintenance.snapshot_diff(older, newer).collect()}
    users = extracts["users"].count()
    removed_from_older = extracts["users"].where("id % 3 = 0").count()
    u = out["user"]
    assert (u["older_rows"], u["newer_rows"], u["added"], u["removed"]) == (
        users - removed_from_older, users, removed_from_older, 0)
    assert all(r["added"] == 0 and r["removed"] == 0 for t, r in out.items() if t != "user")
    for r in out.values():
        assert r["newer_rows"] == r["older_rows"] + r["added"] - r["removed"]

"""Incremental refreshes, expiry, growth, flat relations and pseudonyms. Rows are made up where noted."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, use_utc
from scanmart.plans import upkeep
from scanmart.plans.mart import LOADS, Mart
from scanmart.plans.pipelines import RunFailed, refresh_mart
from scanmart.schemas import mart_schema
from scanmart.sinks import SnapshotStore
from scanmart.sources import Extracts
from tests.tables import write_extracts

UTC = dt.timezone.utc
NIGHTS = [DEFAULT_CONFIG.with_as_of(dt.datetime(2024, 2, day, 12, tzinfo=UTC)) for day in (1, 2, 3, 4)]
T = dt.datetime(2024, 1, 20, tzinfo=UTC)


def new_store(spark):
    use_utc(spark)
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="scanmart-upkeep-"))


def scan(i, status="SUCCESS"):
    return (i, f"scan{i}", 1, T, None, "DONE", status, True)


def scan_extracts(spark, rows):
    return Extracts(spark, write_extracts(spark, {"scan_history": rows}))


def stamps(store, table="repository_scan_history"):
    return sorted((r["id"], r["status"], r["last_job_date"].day) for r in store.read(table).collect())


def test_changes_are_applied_copy_by_copy(spark):
    """Made-up scans: copies of a row come and go one at a time, and kept ones keep their stamp."""
    store, tables = new_store(spark), ["repository_scan_history"]
    nights = [
        ([scan(1), scan(2), scan(2), scan(2), scan(3)], (5, 0, 0), [(1, "SUCCESS", 1)] + [(2, "SUCCESS", 1)] * 3 + [(3, "SUCCESS", 1)]),
        ([scan(1), scan(2), scan(3, "FAIL"), scan(4)], (2, 3, 2), [(1, "SUCCESS", 1), (2, "SUCCESS", 1), (3, "FAIL", 2), (4, "SUCCESS", 2)]),
        ([scan(1), scan(1), scan(2), scan(4)], (1, 1, 3), [(1, "SUCCESS", 1), (1, "SUCCESS", 3), (2, "SUCCESS", 1), (4, "SUCCESS", 2)]),
        ([], (0, 4, 0), []),
    ]
    for cfg, (rows, counts, expected) in zip(NIGHTS, nights):
        extracts = scan_extracts(spark, rows)
        store.write("repository_scan_history", extracts["scan_history"].limit(2), "stopped")  # a stopped run left this
        assert tuple(upkeep.incremental_mart_refresh(extracts, store, cfg, tables).first())[1:] == counts
        assert stamps(store) == expected
        assert tuple(upkeep.incremental_mart_refresh(extracts, store, cfg, tables).first())[1:] == (0, 0, len(rows))
    growth = upkeep.mart_growth_by_table(store).orderBy("as_of").collect()
    assert [(r["rows"], r["change"]) for r in growth] == [(5, None), (4, -1), (4, 0), (0, -4)]


def test_long_chains_of_changes_are_written_whole_again(spark, monkeypatch):
    monkeypatch.setattr(upkeep, "MAX_CHANGES", 2)
    store = new_store(spark)
    for count, cfg in enumerate(NIGHTS, start=1):
        upkeep.incremental_mart_refresh(scan_extracts(spark, [scan(i) for i in range(count)]), store, cfg, ["repository_scan_history"])
    assert len(store.current("repository_scan_history")) == 1
    assert stamps(store) == [(i, "SUCCESS", i + 1) for i in range(4)]


def test_incremental_refresh_equals_a_full_one(spark, sf001, odd):
    store = new_store(spark)
    refresh_mart(Extracts(spark, sf001), store)
    upkeep.incremental_mart_refresh(Extracts(spark, odd), store, NIGHTS[0])
    expected = Mart.built_from(Extracts(spark, odd))
    for table in LOADS:
        rows = store.read(table, mart_schema(table)).drop("last_job_date")
        other = expected[table].drop("last_job_date")
        if table == "deleted_account_details":
            assert sorted(r["id"] for r in rows.collect()) == list(range(1, other.count() + 1))
            rows, other = rows.drop("id"), other.drop("id")
        assert rows.exceptAll(other).isEmpty() and other.exceptAll(rows).isEmpty(), table


def test_failed_load_leaves_its_table_and_is_recorded(spark):
    """A made-up scan id over 50 characters breaks the load."""
    store, tables = new_store(spark), ["repository_scan_history", "language"]
    upkeep.incremental_mart_refresh(scan_extracts(spark, [scan(1)]), store, NIGHTS[0], tables)
    broken = scan_extracts(spark, [(2, "s" * 51, 1, T, None, "DONE", "FAIL", True)])
    with pytest.raises(RunFailed) as failed:
        upkeep.incremental_mart_refresh(broken, store, NIGHTS[1], tables)
    assert {tuple(r) for r in failed.value.outcomes.collect()} == {("repository_scan_history", None, None, None), ("language", 0, 0, 0)}
    refresh_mart(broken, store, NIGHTS[2], tables=tables, raise_on_failure=False)
    refresh_mart(scan_extracts(spark, [scan(1), scan(2)]), store, NIGHTS[3], tables=tables)
    growth = upkeep.mart_growth_by_table(store).where("table = 'repository_scan_history'").orderBy("as_of").collect()
    assert [(r["rows"], r["change"]) for r in growth] == [(1, None), (None, None), (None, None), (2, 1)]


def files(store):
    return {os.path.join(d, f) for d, _, names in os.walk(store.root) for f in names if f.endswith(".parquet")}


def test_expiry_deletes_files_and_keeps_what_readers_need(spark):
    store, tables = new_store(spark), ["repository_scan_history"]
    for night, rows in zip(NIGHTS, ([scan(1)], [scan(1), scan(2)])):
        refresh_mart(scan_extracts(spark, rows), store, night, tables=tables)
    upkeep.incremental_mart_refresh(scan_extracts(spark, [scan(2), scan(3)]), store, NIGHTS[2], tables)
    before = stamps(store)
    leftover, _ = store.write("repository_scan_history", store.read("repository_scan_history"), "stopped")
    running, _ = store.write("repository_scan_history", store.read("repository_scan_history"), "running")

    other = SnapshotStore(spark, store.root)  # another process deletes nothing that it didn't write
    kept = files(store)
    assert not any(r["expired"] for r in upkeep.expire_mart_snapshots(other).collect()) and files(store) == kept

    found = upkeep.expire_mart_snapshots(store, running=["running"]).orderBy("as_of").collect()
    # The newest snapshot is a change to the second one, whose data therefore stays.
    assert [(r["as_of"].day, r["rows"], r["expired"]) for r in found] == [(1, 1, True), (2, 2, False), (3, 2, False)]
    assert stamps(store) == before
    assert not os.path.exists(leftover) and os.path.exists(running) and len(files(store)) < len(kept)
    again = upkeep.expire_mart_snapshots(store, running=["running"]).collect()
    assert len(again) == 2 and not any(r["expired"] for r in again)
    assert len(upkeep.mart_growth_by_table(store).collect()) == 3
    with pytest.raises(ValueError):
        upkeep.expire_mart_snapshots(store, keep=0)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_mart_from_flat_relations_equals_the_nested_one(spark, request, which):
    extracts, store = Extracts(spark, request.getfixturevalue(which)), new_store(spark)
    folder = tempfile.mkdtemp(prefix="scanmart-relations-")
    upkeep.refresh_mart_flat_sources(extracts, folder, store)
    licenses = spark.read.parquet(os.path.join(folder, "license_info"))
    assert licenses.columns == ["tenant_uid", "package_id", "created_dt", "expiry_dt"]
    assert "licenses" not in spark.read.parquet(os.path.join(folder, "tenants")).columns
    nested = Mart.built_from(extracts)
    for table in LOADS:
        drop = ["id"] if table == "deleted_account_details" else []
        a, b = store.read(table, mart_schema(table)).drop(*drop), nested[table].drop(*drop)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table


def test_pseudonyms_join_and_hide(spark):
    """Made-up addresses: equal ones differ in case and blanks."""
    emails = [" Ann@x.example", "ann@X.example ", "bob@x.example", "", None, "ÄNN@x.example", "änn@x.example"]
    rows = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "id long, email string")
    hidden = lambda key, kind="email": [r[0] for r in rows.orderBy("id").select(upkeep.pseudonym(key, kind, "email")).collect()]
    one = hidden(b"k" * 16)
    assert one == hidden(b"k" * 16) and one[0] == one[1] and one[5] == one[6] and one[4] is None and len(set(one)) == 5
    assert not set(one) - {None} & set(hidden(b"j" * 16)) and len(set(hidden(b"k" * 16, "user_name"))) == 7
    plan = rows.select(upkeep.pseudonym(b"secret-key-of-16", "email", "email"))._jdf.queryExecution().toString()
    assert "secret-key" not in plan


def test_pseudonymized_copy(spark, sf001):
    use_utc(spark)
    mart, store, key = Mart.built_from(Extracts(spark, sf001)), new_store(spark), b"a key for the test only"
    counts = {(r["table"], r["column"]): (r["filled"], r["pseudonyms"]) for r in upkeep.pseudonymized_mart_copy(mart, store, key).collect()}
    users = mart["user"]
    distinct = users.select(F.lower(F.trim("email")).alias("e")).where("e is not null").distinct().count()
    assert counts["user", "email"] == (users.where("email is not null").count(), distinct) and len(counts) == 4
    assert store.read("user").join(users, "email").isEmpty()
    assert store.read("user").drop("email").exceptAll(users.drop("email")).isEmpty()
    assert store.read("repository").count() == mart["repository"].count()
    with pytest.raises(ValueError):
        upkeep.pseudonymized_mart_copy(mart, store, b"short")

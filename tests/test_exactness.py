"""Values that must survive unchanged: decimals, durations, JSON text, exported text, flat sources.
All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from scanmart.config import use_utc
from scanmart.functions import rounded_eloc
from scanmart.functions.json import is_json
from scanmart.functions.time import seconds_between
from scanmart.operators.graph import connected_components
from scanmart.plans import mart, queues, scans
from scanmart.plans.quality import validate_raw_tables
from scanmart.sinks import export_bundle
from scanmart.sources import Extracts
from scanmart.streaming import jobs
from tests.tables import write_extracts

UTC = dt.timezone.utc


def at(day, hour=0, micro=0):
    return dt.datetime(2024, 1, day, hour, 0, 0, micro, tzinfo=UTC)


def test_eloc_is_rounded_once(spark):
    rows = spark.createDataFrame([('{"eloc": 0.49999999999}',), ('{"eloc": 0.5}',), ('{"eloc": "-12.5"}',)], "data string")
    assert [r[0] for r in rows.select(rounded_eloc("data")).collect()] == [0, 1, -13]


def test_durations_keep_microseconds(spark):
    rows = spark.createDataFrame([(at(1), at(1, micro=2))], "a timestamp, b timestamp")
    assert rows.select(seconds_between("a", "b")).first()[0] == 2e-6


def test_is_json(spark):
    cases = {'{"a":1}': True, "": False, '{"a":1} xyz': False, '{"a":1,"a":2}': True, "null": True, "[1": False, "1,2": False}
    rows = spark.createDataFrame([(c,) for c in cases], "t string")
    assert {r.t: r.ok for r in rows.select("t", is_json(F.col("t")).alias("ok")).collect()} == cases


@pytest.mark.parametrize("metadata", ["", '{"old_value": {"user_name": "x"}} xyz'])
def test_invalid_deletion_event_fails(spark, metadata):
    use_utc(spark)
    folder = write_extracts(spark, {"event_log": [(1, "ACCOUNT_DELETED", metadata, at(1))]})
    with pytest.raises(Exception, match="invalid JSON"):
        mart.load_deleted_accounts(Extracts(spark, folder)).collect()


def test_exported_text_is_unchanged(spark):
    rows = [("1 Day ", ' "quoted", text'), ("line\nbreak", "\\")]
    root = tempfile.mkdtemp(prefix="scanmart-bundle-")
    export_bundle(spark, {"Sheet": spark.createDataFrame(rows, "a string, b string")}, root, "2024-01-26")
    back = spark.read.csv(f"{root}/2024-01-26/*/sheet", header=True, escape='"', multiLine=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_clean_extract_and_empty_streams_give_empty_results(spark):
    use_utc(spark)
    folder = write_extracts(spark, {})
    quarantine = tempfile.mkdtemp(prefix="scanmart-quarantine-") + "/rows"
    assert validate_raw_tables(Extracts(spark, folder), quarantine).collect() == []
    for job in (jobs.stream_account_deletions, jobs.stream_pr_failures, jobs.stream_stuck_scan_alerts):
        assert job(spark, folder, jobs.StreamPaths(tempfile.mkdtemp(prefix="scanmart-stream-"))).count() == 0


def test_long_chain_is_one_component(spark):
    ids = [*range(0, 300, 2), *range(299, 0, -2)]
    links = [(g, n) for g, pair in enumerate(zip(ids, ids[1:])) for n in pair] + [(1000, 500)]
    found = connected_components(spark.createDataFrame(links, "group long, node long")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: 0 for n in ids} | {500: 500}


def test_flat_sources_load_the_same_rows(spark, sf001):
    use_utc(spark)
    nested = Extracts(spark, sf001)
    source = Extracts(spark, reader=nested.flat_relations().__getitem__, flat=True)
    for load in (mart.load_organization, mart.load_organization_user, mart.load_repository_language, mart.load_user_integration):
        a, b = load(nested), load(source)
        assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_peak_concurrent_scans(spark):
    use_utc(spark)
    scan = lambda i, a, b: (i, "s", 1, a, b, "DONE", "SUCCESS", True)
    rows = [scan(1, at(1, 22), at(2, 2)), scan(1, at(1, 22), at(2, 2)), scan(2, at(2, 1), at(2, 3)), scan(3, at(2, 3), at(3)), scan(4, at(4), None)]
    found = scans.run_peak_concurrent_scans(spark, write_extracts(spark, {"scan_history": rows})).orderBy("day").collect()
    plain = [(r["day"].day, r["peak"], r["peak_from"].replace(tzinfo=UTC), r["busy_hours"]) for r in found]
    assert plain == [(1, 1, at(1, 22), 2.0), (2, 2, at(2, 1), 25.0)]


def test_queue_backlog_trend(spark):
    use_utc(spark)
    row = lambda saved, scan, module, start: (saved, scan, 1, "x", "QUEUED", module, start, None)
    rows = [
        row(at(2, 12), "a", "m", at(2)), row(at(2, 12), "a", "m", at(1)), row(at(2, 9), "z", "m", at(1)), row(at(2, 12), "b", "n", None),
        row(at(4, 12), "a", "m", at(4, 1)), row(at(4, 12), "b", "n", at(4)),
    ]
    found = queues.run_queue_backlog_trend(spark, write_extracts(spark, {"queue_snapshots": rows})).collect()
    plain = {(r["day"].day, r["module_name"]): (r["stuck"], r["scans"], r["change"]) for r in found}
    assert plain == {(2, "m"): (2, 1, None), (2, "n"): (0, 0, None), (4, "m"): (0, 0, -2), (4, "n"): (1, 1, 1)}

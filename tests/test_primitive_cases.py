"""Hand-worked rows of building blocks. All rows are made up for the tests."""

import datetime as dt

import pytest

from scanmart.config import use_utc
from scanmart.plans import primitives
from tests.tables import write_extracts

UTC = dt.timezone.utc
T = dt.datetime(2024, 1, 25, 10, 30, tzinfo=UTC)


def deletion(i, reasons):
    return (i, "ACCOUNT_DELETED", '{"old_value": {"reasons": %s, "created_dt": "2023-12-31"}, "new_value": null}' % reasons, T)


def repository(i, languages, meta=None):
    return (i, 1, f"r{i}", f"n{i}", False, T, None, False, meta, "github", languages and [(k, code) for k, code in enumerate(languages)])


@pytest.fixture(scope="module")
def folder(spark):
    use_utc(spark)
    expiries = [T + dt.timedelta(days=3, hours=5), T - dt.timedelta(hours=1), None]
    return write_extracts(spark, {
        "tenants": [(1, "t", T, None, "s", False, "cloud", [(1, T, expiry) for expiry in expiries])],
        "metering": [(1, "t", "loc", 1.5, "a"), (2, "t", "loc", 2.0, "b"), (3, "t", "users", None, "t"), (4, "u", "loc", float("nan"), "c")],
        "repositories": [repository(1, [3, 1, 3], '{"url": "x"}'), repository(2, []), repository(3, None)],
        "event_log": [deletion(1, '["a", "b[1]"]'), deletion(2, "[]"), deletion(3, "null")],
        "scan_history": [(1, "s", 1, T, None, "x", "FAIL", True), (2, "s", 1, None, None, "x", "FAIL", True), (3, "s", 2, T, None, "x", "FAIL", True)],
        "scan_queue": [(f"q{i}", 1, "x", "RUNNING", "m", at, at) for i, at in enumerate([T, None, T + dt.timedelta(microseconds=5), T])],
        "pr_queue": [(1, 1, "r", "FAIL", None, T, "s", "a", "b", None)],
    })


EXPECTED = {
    "agg_sum": {("t", "loc", 3.5), ("t", "users", None), ("u", "loc", "nan")},
    "agg_collect_distinct": {(1, (1, 3))},
    "json_to_text": {(1, '{"url": "x"}'), (2, None), (3, None)},
    "string_replace": {(1, '"a","b1"'), (2, ""), (3, None)},
    "text_to_array": {(1, ('"a"', '"b1"')), (2, ()), (3, None)},
    "string_concat": {(1, "2 scans"), (2, "1 scans")},
    "array_to_text": {(1, "3,1,3"), (2, ""), (3, None)},
    "array_dedupe": {(1, (1, 3)), (2, ()), (3, None)},
    "run_clock": {(1, dt.datetime(2024, 1, 26, 12), dt.date(2024, 1, 26), "2024-01-26")},
    # From 2024-01-26 12:00: 2 days 3.5 hours ahead, and 26.5 hours back.
    "interval_days_hours": {(1, T.replace(tzinfo=None) + dt.timedelta(days=3, hours=5), 2, 3), (1, T.replace(tzinfo=None) - dt.timedelta(hours=1), -1, -2), (1, None, None, None)},
    "minus_interval": {(1, dt.datetime(2024, 1, 24, 10, 30))},
}


def plain(value):
    return tuple(value) if isinstance(value, list) else "nan" if value != value else value


@pytest.mark.parametrize("name", EXPECTED)
def test_building_block(spark, folder, name):
    rows = getattr(primitives, f"run_{name}")(spark, folder).collect()
    assert len(rows) == len(EXPECTED[name]) and {tuple(map(plain, r)) for r in rows} == EXPECTED[name]


def test_sorted_blocks_are_in_order(spark, folder):
    assert [r["id"] for r in primitives.run_sort_ascending(spark, folder).collect()] == [1, 2, 3]
    found = [r["scan_id"] for r in primitives.run_sort_text_descending(spark, folder).collect()]
    assert found == ["q1", "q2", "q0", "q3"]  # null first, then latest text, ties by id

"""The organization history against a plain version. All organizations are made up."""

import datetime as dt
import random
import tempfile

import pytest

from scanmart.config import DEFAULT_CONFIG, use_utc
from scanmart.plans import organization_history
from scanmart.plans.organization_history import update_organization_history
from scanmart.schemas import mart_schema
from scanmart.sinks import SnapshotStore

DAYS = [DEFAULT_CONFIG.with_as_of(dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc)) for day in range(1, 8)]


def new_store(spark):
    use_utc(spark)
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="scanmart-history-"))


def organization(i, status=None, package="Basic"):
    return (i, f"o{i}", f"Org {i}", None, None, status, None, 1, package, dt.datetime(2024, 1, 1), None)


def publish(store, cfg, rows):
    schema, run_id = mart_schema("organization"), f"run-{cfg.as_of_text}"
    df = store.spark.createDataFrame([(*row, cfg.as_of.replace(tzinfo=None)) for row in rows], schema)
    store.publish([("organization", run_id, *store.write("organization", df, run_id))], cfg.as_of_text)


def found(history):
    rows = history.selectExpr("id", "status", "package_name", "day(valid_from) AS a", "day(valid_to) AS b").collect()
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("max_changes", [30, 1])
def test_history_equals_plain_one(spark, monkeypatch, max_changes):
    """Rows come, go, change and return; every few runs the table may be written whole again."""
    monkeypatch.setattr(organization_history, "MAX_CHANGES", max_changes)
    rnd, mart, history, expected, valid = random.Random(6), new_store(spark), new_store(spark), [], {}
    for cfg in DAYS[:5]:
        rows = [organization(i, rnd.choice([None, "A"]), rnd.choice(["Basic", "Pro"])) for i in range(8) if rnd.random() < 0.7]
        publish(mart, cfg, rows + rows[:2])
        now = {(row[0], row[5], row[8]) for row in rows}
        expected += [(*row, valid.pop(row), cfg.as_of.day) for row in set(valid) - now]
        valid |= {row: cfg.as_of.day for row in now - set(valid)}
        result = update_organization_history(mart, history)
        assert found(result) == sorted(expected + [(*row, since, None) for row, since in valid.items()], key=repr)


def test_history_outlives_snapshots_and_repeats(spark):
    store = new_store(spark)
    assert update_organization_history(store, store).isEmpty()
    for cfg, rows in zip(DAYS, ([organization(1)], [organization(1, "D")], [])):
        publish(store, cfg, rows)
    expected = [(1, "D", "Basic", 2, 3), (1, None, "Basic", 1, 2)]
    assert found(update_organization_history(store, store)) == sorted(expected, key=repr)
    publish(store, DAYS[1], [organization(9)])  # a second run for an instant that the history has
    store.expire(keep=1)
    assert found(update_organization_history(store, store)) == sorted(expected, key=repr)
    publish(store, DEFAULT_CONFIG, [organization(1)])
    with pytest.raises(ValueError):
        update_organization_history(store, store)

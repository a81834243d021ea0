"""Validation rules on made-up rows."""

import datetime as dt
import os
import tempfile

from scanmart.config import use_utc
from scanmart.plans.quality import duplicate_rows, validate_raw_tables
from scanmart.sources import Extracts
from tests.tables import write_extracts

UTC = dt.timezone.utc


def test_rules_and_quarantine(spark):
    use_utc(spark)
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Made-up rows that break one rule each; 'é' counts as one character.
    repo = (1, 1, "é" * 50, "n", False, t, None, False, "{bad", "github", [])
    tables = {
        "repositories": [repo, repo, (2, 1, "u" * 51, "n", False, t, None, False, '{"url": "x"}', "github", [])],
        "metering": [(1, "t", "loc", float("nan"), "i"), (None, "t", "loc", 1.0, "i")],
        "organizations": [(5, "o", "n", "s", "team", "A", None, 1,
                           [(1, 2, "X" * 51, t, 1), (2, 3, "A", t, 1)])],
    }
    folder = write_extracts(spark, tables)
    quarantine = os.path.join(tempfile.mkdtemp(prefix="scanmart-q-"), "q")
    got = {(r["table"], r["column"], r["rule"]): r["bad_rows"] for r in
           validate_raw_tables(Extracts(spark, folder), quarantine).collect()}
    assert got == {
        ("repositories", "uid", "too_long"): 1,
        ("repositories", "repo_meta", "bad_json"): 2,
        ("repositories", "*", "duplicate_row"): 1,
        ("metering", "value", "nan"): 1,
        ("metering", "id", "null_key"): 1,
        ("organizations", "members.status", "too_long"): 1,
    }
    q = spark.read.parquet(quarantine)
    assert q.count() == 7 and set(q.columns) == {"table", "column", "rule", "bad", "row"}


def test_rows_of_large_tables_are_not_shuffled_to_find_repeated_ones(spark):
    rows = spark.range(200_000).selectExpr("id % 199990 AS id", "repeat('x', 50) AS text")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        found = duplicate_rows(rows)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r["id"], r["n"]) for r in found.collect()) == [(i, 2) for i in range(10)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

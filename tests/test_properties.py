"""Property tests over generated inputs, checked in one Spark job per property."""

import datetime as dt

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanmart.config import RunConfig, use_utc
from scanmart.functions import calendar_age, whole_hours_between

DATES = st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2025, 12, 31))
EDGES = st.sampled_from([dt.date(2024, 2, 29), dt.date(2024, 1, 31), dt.date(2023, 2, 28), dt.date(2024, 3, 31)])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.one_of(DATES, EDGES), st.one_of(DATES, EDGES)), min_size=50, max_size=200))
def test_calendar_age_matches_duckdb_age(spark, pairs):
    df = spark.createDataFrame(pairs, "c date, d date")
    _, months, days = calendar_age("c", "d")
    got = [(r["m"], r["dd"]) for r in df.select(months.alias("m"), days.alias("dd")).collect()]
    con = duckdb.connect()
    want = [
        con.execute(
            "SELECT CAST(date_part('month', age(?::DATE, ?::DATE)) AS INTEGER), "
            "CAST(date_part('day', age(?::DATE, ?::DATE)) AS INTEGER)", [d, c, d, c]
        ).fetchone()
        for c, d in pairs
    ]
    assert got == [tuple(w) for w in want]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=-3 * 86_400_000_000, max_value=3 * 86_400_000_000), min_size=20, max_size=100))
def test_age_cutoff_equals_whole_hours(spark, offsets):
    """started_on <= as_of - 12h exactly when the truncated age in hours is at least 12."""
    use_utc(spark)
    cfg = RunConfig()
    starts = [(cfg.as_of + dt.timedelta(microseconds=o),) for o in offsets]
    df = spark.createDataFrame(starts, "t timestamp")
    rows = df.select(
        (F.col("t") <= cfg.shifted(hours=-12)).alias("cut"),
        (whole_hours_between(F.col("t"), cfg.as_of_ts()) >= 12).alias("age"),
    ).collect()
    assert all(r["cut"] == r["age"] for r in rows)

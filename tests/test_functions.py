"""Hand-worked cases for the column functions."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scanmart.config import RunConfig, use_utc
from scanmart.functions import (
    rounded_eloc,
    subscription_label,
    tenure_days_text,
    tenure_months_text,
    utc_text,
    week_start_sunday,
    whole_hours_between,
)

UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "created,deleted,days,months",
    [
        ("2024-01-10", "2024-01-10", "1", "1 Day "),
        ("2023-11-10", "2024-01-10", "61", "2 Month 1 Day "),
        ("2023-01-10", "2024-01-10", "365", "1 Day "),
        ("2023-02-20", "2023-04-05", "44", "1 Month 13 Day "),
        ("2024-01-31", "2024-03-01", "30", "1 Month 1 Day "),
        ("2024-03-05", "2024-02-20", "-14", "-14 Day "),
        ("2024-04-05", "2024-02-20", "-45", "-1 Month -14 Day "),
        (None, "2024-02-20", None, None),
    ],
)
def test_tenure_labels(spark, created, deleted, days, months):
    df = spark.createDataFrame([(created, deleted)], "c string, d string").select(
        F.col("c").cast("date").alias("c"), F.col("d").cast("date").alias("d")
    )
    row = df.select(
        tenure_days_text(F.col("c"), F.col("d")).alias("a"),
        tenure_months_text(F.col("c"), F.col("d")).alias("b"),
    ).first()
    assert (row["a"], row["b"]) == (days, months)


@pytest.mark.parametrize(
    "expiry,status,label",
    [
        ("2024-01-30 00:00:00", "Active", "Subscription will expire in 3 days 12 Hours "),
        ("2024-01-30 00:00:00", "Deleted", "User Deleted"),
        ("2024-01-26 00:00:00", "Active", "Subscription expired"),
        ("2024-01-25 00:00:00", "Deleted", "Expired"),
        ("2024-01-25 00:00:00", "Active", "Expired"),
        (None, "Active", "Free package subscription"),
        (None, "Deleted", "User Deleted"),
    ],
)
def test_subscription_label(spark, expiry, status, label):
    use_utc(spark)
    df = spark.createDataFrame([(expiry, status)], "e string, s string")
    out = df.select(
        subscription_label(F.col("e").cast("timestamp"), F.col("s"), RunConfig().as_of_ts()).alias("x")
    ).first()["x"]
    assert out == label


def test_rounded_eloc(spark):
    rows = [
        ('{"eloc": 12.5}', 13),
        ('{"eloc": -12.5}', -13),
        ('{"eloc": "12.5"}', 13),
        ('{"eloc": 1.25e2}', 125),
        ('{"eloc": 7}', 7),
        ('{"eloc": null}', None),
        ('{"files": 3}', None),
    ]
    df = spark.createDataFrame(rows, "data string, want long")
    got = df.select(rounded_eloc("data").alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_rounded_eloc_rejects_text(spark):
    df = spark.createDataFrame([('{"eloc": "x"}',)], "data string")
    with pytest.raises(PySparkException):
        df.select(rounded_eloc("data")).collect()


def test_utc_text_and_hours(spark):
    use_utc(spark)
    cfg = RunConfig()
    rows = [
        (dt.datetime(2024, 1, 26, 0, 0, tzinfo=UTC), "2024-01-26 00:00:00+00", 12),
        (dt.datetime(2024, 1, 26, 0, 0, 0, 1, tzinfo=UTC), "2024-01-26 00:00:00.000001+00", 11),
        (dt.datetime(2024, 1, 25, 11, 30, 0, 120000, tzinfo=UTC), "2024-01-25 11:30:00.12+00", 24),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "t timestamp, text string, hours long")
    got = df.select(
        utc_text("t").alias("a"), whole_hours_between(F.col("t"), cfg.as_of_ts()).alias("b"), "text", "hours"
    ).collect()
    for r in got:
        assert (r["a"], r["b"]) == (r["text"], r["hours"])


def test_week_start_sunday(spark):
    days = ["2024-01-21", "2024-01-26", "2024-01-27", "2024-01-28"]
    want = ["2024-01-21", "2024-01-21", "2024-01-21", "2024-01-28"]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    got = [r[0].isoformat() for r in df.select(week_start_sunday(F.col("d").cast("date"))).collect()]
    assert got == want


def test_config_week_start():
    assert RunConfig().week_start == dt.datetime(2024, 1, 21, tzinfo=UTC)
    sunday = RunConfig(as_of=dt.datetime(2024, 1, 28, 9, tzinfo=UTC))
    assert sunday.week_start == dt.datetime(2024, 1, 28, tzinfo=UTC)
    with pytest.raises(ValueError):
        RunConfig(as_of=dt.datetime(2024, 1, 1))

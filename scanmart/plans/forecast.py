"""Forecast of the full scans that start in each hour of the coming week."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanmart.config import RunConfig, use_utc
from scanmart.plans.history import started_scans
from scanmart.sources import Extracts

FORECAST = RunConfig(as_of=datetime(2024, 1, 24, tzinfo=timezone.utc))
HALF_LIFE = 3  # weeks after which a week counts half
WEEK = 168  # hours


def scan_load_forecast(extracts: Extracts, cfg: RunConfig = FORECAST) -> DataFrame:
    """(hour, expected) for the 168 hours from the run instant, which must be a full hour.

    The expected number is the recent mean, times how busy the day of the week and the hour of the day
    are against it. Recent weeks count more. Scans from the run instant on have no influence, and a week
    that the history covers only in part is left out, unless it is the only one.
    """
    if cfg.as_of.replace(minute=0, second=0, microsecond=0) != cfg.as_of:
        raise ValueError("the forecast starts at a full hour")
    as_of = cfg.as_of_ts()
    before = F.floor((F.unix_micros(as_of) - F.unix_micros("started_on") - 1) / 3.6e9)  # whole hours before the run instant
    past = started_scans(extracts).where(F.col("started_on") < as_of).groupBy(before.alias("before")).agg(F.count("*").alias("scans"))
    longest = past.agg(F.max("before")).first()[0] or 0
    weeks = max((longest + 1) // WEEK, 1)
    weight = F.pow(F.lit(0.5), F.floor(F.col("before") / WEEK) / HALF_LIFE)
    slots = past.where(F.col("before") < weeks * WEEK).groupBy((WEEK - 1 - F.col("before") % WEEK).alias("id")).agg(
        (F.sum(F.col("scans") * weight) / sum(0.5 ** (week / HALF_LIFE) for week in range(weeks))).alias("mean")
    )
    hours = extracts.spark.range(WEEK).join(slots, "id", "left").withColumn("mean", F.coalesce("mean", F.lit(0.0)))
    mean = lambda *keys: F.avg("mean").over(Window.partitionBy(*keys))
    day, hour, every = mean(F.floor(F.col("id") / 24)), mean(F.col("id") % 24), mean(F.lit(0))
    return hours.select(
        (as_of + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour"),
        F.when(every > 0, day * hour / every).otherwise(0.0).alias("expected"),
    )


def run_scan_load_forecast(spark: SparkSession, source_dir: str, cfg: RunConfig = FORECAST) -> DataFrame:
    use_utc(spark)
    return scan_load_forecast(Extracts(spark, source_dir), cfg)

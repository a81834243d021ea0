"""Work-queue analytics at the run instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, use_utc
from scanmart.functions import hours_between, whole_hours_between
from scanmart.sources import Extracts


def queued_at(extracts: Extracts, cfg: RunConfig) -> DataFrame:
    """Queue rows started at or before the run instant (repeats included, any status)."""
    return extracts["scan_queue"].where(F.col("started_on") <= cfg.as_of_ts())


def stuck_scan_age_buckets(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Queue rows and distinct scans per module and age bucket ('0-11h', '12-23h',
    '24-71h', '72h+'), age in whole hours at the run instant."""
    q = queued_at(extracts, cfg)
    age = whole_hours_between("started_on", cfg.as_of_ts())
    bucket = (
        F.when(age < 12, "0-11h").when(age < 24, "12-23h").when(age < 72, "24-71h").otherwise("72h+")
    )
    return q.groupBy("module_name", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("queued"), F.count_distinct("scan_id").alias("scans")
    )


STUCK_SCAN_AGE_BUCKETS_SQL = """
WITH q AS (SELECT *, CAST(floor(epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00' - started_on) / 3600000000) AS BIGINT) AS age
           FROM scan_queue WHERE started_on <= TIMESTAMPTZ '2024-01-26 12:00:00+00')
SELECT module_name, CASE WHEN age < 12 THEN '0-11h' WHEN age < 24 THEN '12-23h'
                         WHEN age < 72 THEN '24-71h' ELSE '72h+' END AS bucket,
       count(*) AS queued, count(DISTINCT scan_id) AS scans
FROM q GROUP BY 1, 2
"""


def queue_wait_by_module(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Queue rows per module and status with mean and max wait in hours since start."""
    q = queued_at(extracts, cfg)
    wait = hours_between("started_on", cfg.as_of_ts())
    return q.groupBy("module_name", "status").agg(
        F.count(F.lit(1)).alias("queued"), F.avg(wait).alias("avg_wait_hours"), F.max(wait).alias("max_wait_hours")
    )


QUEUE_WAIT_BY_MODULE_SQL = """
SELECT module_name, status, count(*) AS queued,
       avg(epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00') - epoch_us(started_on)) / 3.6e9 AS avg_wait_hours,
       max(epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00') - epoch_us(started_on)) / 3.6e9 AS max_wait_hours
FROM scan_queue WHERE started_on <= TIMESTAMPTZ '2024-01-26 12:00:00+00' GROUP BY 1, 2
"""


def queue_backlog_trend(extracts: Extracts, min_hours: int = 12) -> DataFrame:
    """Stuck scans per day and module, from the last saved state of the queue on each UTC day.

    A row is stuck when it started at least ``min_hours`` before the state was saved. Every
    module has a row on every day with a state; change compares with the day before it.
    """
    day = F.to_date("snapshot_on").alias("day")
    states = extracts["queue_snapshots"]
    last = states.groupBy(day).agg(F.max("snapshot_on").alias("snapshot_on"))
    stuck = (
        states.where(F.col("started_on") <= F.col("snapshot_on") - F.expr(f"interval {int(min_hours)} hours"))
        .join(last, "snapshot_on").groupBy("day", "module_name").agg(F.count("*").alias("stuck"), F.count_distinct("scan_id").alias("scans"))
    )
    # Each module with all days: both sides are small summaries of the table.
    days = last.agg(F.collect_list("day").alias("days"))
    modules = states.select("module_name").distinct().join(F.broadcast(days)).select("module_name", F.explode("days").alias("day"))
    counts = modules.join(stuck, ["day", "module_name"], "left").fillna(0, ["stuck", "scans"])
    before = F.lag("stuck").over(Window.partitionBy("module_name").orderBy("day"))
    return counts.select("day", "module_name", "stuck", "scans", (F.col("stuck") - before).alias("change"))


def run_stuck_scan_age_buckets(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return stuck_scan_age_buckets(Extracts(spark, source_dir), cfg)


def run_queue_wait_by_module(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return queue_wait_by_module(Extracts(spark, source_dir), cfg)


def run_queue_backlog_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return queue_backlog_trend(Extracts(spark, source_dir))

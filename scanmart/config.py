"""Run configuration and session helpers.

A run is pinned to one instant, ``as_of``. Every job derives its clock values (cut-offs, week
starts, audit stamps, bundle dates) from it as literals, so reruns with the same inputs give
the same outputs and Catalyst can fold the bounds into pushed-down filters.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2024, 1, 26, 12, 0, 0, tzinfo=timezone.utc)

# Statuses after which a PR scan attempt no longer moves.
TERMINAL_PR_STATUSES = ("ABORT", "FAIL", "NO_FILES", "SUCCESS")


@dataclass(frozen=True)
class RunConfig:
    """Parameters shared by the jobs of one run.

    as_of: the run instant (timezone-aware; converted to UTC).
    stuck_hours: age at which a queued scan counts as stuck.
    excluded_suffixes: e-mail endings (matched ignoring case, no '@' anchor) left out of
        the user and churn reports, e.g. internal staff domains.
    excluded_emails: exact e-mail addresses left out of the same reports.
    """

    as_of: datetime = DEFAULT_AS_OF
    stuck_hours: int = 12
    excluded_suffixes: tuple[str, ...] = ("staff.example",)
    excluded_emails: tuple[str, ...] = ()
    terminal_pr_statuses: tuple[str, ...] = field(default=TERMINAL_PR_STATUSES)

    def __post_init__(self):
        as_of = self.as_of
        if as_of.tzinfo is None:
            raise ValueError("as_of must be timezone-aware")
        object.__setattr__(self, "as_of", as_of.astimezone(timezone.utc))

    def with_as_of(self, as_of: datetime) -> "RunConfig":
        return replace(self, as_of=as_of)

    # Literals derived from the run instant -------------------------------------------------
    @property
    def as_of_text(self) -> str:
        """UTC wall-clock text of as_of, e.g. '2024-01-26 12:00:00'."""
        return self.as_of.strftime("%Y-%m-%d %H:%M:%S.%f")

    def as_of_ts(self) -> Column:
        """as_of as a zoned timestamp literal, independent of the session zone."""
        return F.lit(self.as_of.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")

    def as_of_ntz(self) -> Column:
        """as_of's UTC wall-clock time as timestamp_ntz (the mart's last_job_date)."""
        return F.lit(self.as_of_text).cast("timestamp_ntz")

    def shifted(self, **delta) -> Column:
        """as_of plus a timedelta, as a zoned timestamp literal."""
        t = self.as_of + timedelta(**delta)
        return F.lit(t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")

    @property
    def week_start(self) -> datetime:
        """00:00 UTC of the Sunday on or before as_of's UTC date."""
        day = self.as_of.replace(hour=0, minute=0, second=0, microsecond=0)
        # Python: Monday=0 ... Sunday=6; days since Sunday:
        return day - timedelta(days=(day.weekday() + 1) % 7)

    @property
    def bundle_date(self) -> str:
        return self.as_of.strftime("%Y-%m-%d")


DEFAULT_CONFIG = RunConfig()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: dates, hours and text renderings are UTC everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a local
    session without either setting gets a fresh private temporary folder; a cluster session
    without one is an error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="scanmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read back, with no lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return "/".join([shared_dir(spark).rstrip("/"), "scanmart", purpose, uuid.uuid4().hex])


def stored(df: DataFrame) -> DataFrame:
    """The table written as Parquet to the shared folder and read back, with no lineage.

    Unlike a checkpoint it is computed once, empty partitions leave no files, and joins know its
    size. Rows come back in other partitions.
    """
    path = new_work_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

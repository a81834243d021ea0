"""Streaming jobs over the raw tables.

Each job reads one table as a file stream (files in arrival order), keeps its progress and
state in a checkpoint folder, and writes to a sink that tolerates replays: append-only
jobs use the Parquet file sink (exactly-once through its commit log); keyed aggregations
emit updated keys per micro-batch, which are appended as published deltas and compacted
into a base now and then; readers take each key's row from the latest batch, so a batch
replayed after a failure changes nothing.
``trigger(availableNow=True)`` processes everything present and stops; a scheduler can
rerun the same job on the same checkpoint to pick up new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, new_work_dir, use_utc
from scanmart.functions import json_text, rounded_eloc, seconds_between, whole_hours_between
from scanmart.operators.ownership import ownership
from scanmart.plans.mart import deleted_account_rows
from scanmart.sinks import SnapshotStore
from scanmart.sinks.fs import path_exists
from scanmart.sinks.fs import is_directory
from scanmart.sources import Extracts
from scanmart.sources.extracts import raw_schema


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table as a stream: ``<source_dir>/<table>.parquet`` as a folder of files, or a
    single file of that name in ``source_dir``."""
    reader = spark.readStream.schema(raw_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = os.path.join(source_dir, f"{table}.parquet")
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


class StreamPaths:
    """Checkpoint and sink folders of one streaming job."""

    def __init__(self, root: str):
        self.root = root
        self.checkpoint = os.path.join(root, "checkpoint")
        self.sink = os.path.join(root, "sink")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamPaths":
        return cls(new_work_dir(spark, f"streams/{job}"))


def _append_to_files(df: DataFrame, paths: StreamPaths, name: str) -> None:
    q = (
        df.writeStream.queryName(name)
        .format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.sink)
    )
    q.awaitTermination()


def _appended(spark: SparkSession, paths: StreamPaths, stream: DataFrame) -> DataFrame:
    """Everything that a stream has appended; empty before its first file."""
    if not path_exists(spark, paths.sink):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(paths.sink)


def _latest_by_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest ``_batch`` (replays of one batch are identical)."""
    cols = [c for c in rows.columns if c not in keys and c != "_batch"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("_batch", *cols)).alias("r"))
    return newest.select(*keys, F.col("r._batch").alias("_batch"), *[F.col(f"r.{c}").alias(c) for c in cols])


def _merge_by_key(df: DataFrame, paths: StreamPaths, name: str, keys: list[str], compact_every: int = 20) -> None:
    """Run a keyed aggregation in update mode and keep a keyed table of its results.

    Each micro-batch appends only its updated keys as a delta, published atomically; every
    ``compact_every`` batches the base and the deltas are merged into a new base. A batch
    therefore writes what it changed, not the whole table, and a replayed batch only
    republishes identical rows.
    """
    store = SnapshotStore(df.sparkSession, paths.sink)

    def merge(batch: DataFrame, batch_id: int) -> None:
        run = f"batch-{batch_id:012d}"
        updates = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        path, rows = store.write(f"{name}.delta", updates, run)
        store.publish([(f"{name}.delta", run, path, rows)], "")
        if batch_id % compact_every == compact_every - 1:
            merged = _latest_by_batch(_current_rows(store, name), keys)
            path, rows = store.write(name, merged, run)
            store.publish([(name, run, path, rows)], "")

    q = (
        df.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _current_rows(store: SnapshotStore, name: str) -> DataFrame | None:
    """The latest base plus every delta published after it (before de-duplication)."""
    manifest = store.manifest()
    base = manifest.where(F.col("table") == name).orderBy(F.desc("run_id")).select("path", "run_id").first()
    deltas = manifest.where(F.col("table") == f"{name}.delta")
    if base is not None:
        deltas = deltas.where(F.col("run_id") > base["run_id"])
    paths = [r["path"] for r in deltas.select("path").collect()]
    if base is not None:
        paths.append(base["path"])
    if not paths:
        return None
    return store.spark.read.parquet(*paths)


def read_merged(spark: SparkSession, paths: StreamPaths, name: str, keys: list[str]) -> DataFrame | None:
    """The keyed table kept by :func:`_merge_by_key`: one row per key."""
    rows = _current_rows(SnapshotStore(spark, paths.sink), name)
    if rows is None:
        return None
    return _latest_by_batch(rows, keys).drop("_batch")


# ----------------------------------------------------------------------------- jobs
def stream_scan_status_counts(
    spark: SparkSession, source_dir: str, paths: StreamPaths, files_per_batch: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Hourly scan counts per status, updated as scan rows arrive. There is no watermark:
    a late row updates its (possibly old) window, so the result always equals the batch
    count; the state holds one count per (hour, status)."""
    s = read_stream(spark, source_dir, "scan_history", files_per_batch).where(F.col("started_on").isNotNull())
    counts = s.groupBy(F.window("started_on", "1 hour").alias("w"), "status").agg(
        F.count(F.lit(1)).alias("scans")
    ).select(F.col("w.start").alias("window_start"), "status", "scans")
    _merge_by_key(counts, paths, "scan_status_counts", ["window_start", "status"], compact_every)
    out = read_merged(spark, paths, "scan_status_counts", ["window_start", "status"])
    if out is None:  # no file has arrived yet
        return spark.createDataFrame([], "window_start timestamp, status string, scans long")
    return out.select("window_start", "status", "scans")


def stream_latest_usage(
    spark: SparkSession, source_dir: str, paths: StreamPaths, files_per_batch: int | None = None,
    compact_every: int = 20,
) -> DataFrame:
    """Latest size snapshot per repository kept as streaming state: a late snapshot
    replaces the state only when it ranks higher (snapshot_time, snapshot_id, id)."""
    u = read_stream(spark, source_dir, "usage_snapshots", files_per_batch)
    best = u.groupBy("repository_uid").agg(
        F.max(F.struct("snapshot_time", "snapshot_id", "id", "data")).alias("b"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select(
        "repository_uid",
        F.col("b.snapshot_time").alias("snapshot_time"),
        F.col("b.snapshot_id").alias("snapshot_id"),
        rounded_eloc(F.col("b.data")).alias("loc"),
        "snapshots",
    )
    _merge_by_key(best, paths, "latest_usage", ["repository_uid"], compact_every)
    out = read_merged(spark, paths, "latest_usage", ["repository_uid"])
    if out is None:  # no file has arrived yet
        return spark.createDataFrame(
            [], "repository_uid string, snapshot_time timestamp, snapshot_id long, loc long, snapshots long"
        )
    return out.select("repository_uid", "snapshot_time", "snapshot_id", "loc", "snapshots")


def stream_stuck_scan_alerts(
    spark: SparkSession, source_dir: str, paths: StreamPaths, cfg: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Queue rows that are at least ``stuck_hours`` old at the run instant, with their
    owners (stream-static join with the ownership dimension), each emitted once."""
    q = read_stream(spark, source_dir, "scan_queue").where(
        F.col("started_on") <= cfg.shifted(hours=-cfg.stuck_hours)
    )
    own = ownership(Extracts(spark, source_dir)).select(
        "repository_id", "repository_uid", "organization_slug", "tenant_uid"
    )
    alerts = q.join(own, "repository_id").select(
        "scan_id", "repository_uid", "module_name", "status", "started_on", "updated_on",
        "organization_slug", "tenant_uid",
        whole_hours_between(F.col("started_on"), cfg.as_of_ts()).alias("scan_age"),
    )
    _append_to_files(alerts, paths, "stuck_scan_alerts")
    return _appended(spark, paths, alerts)


def stream_pr_failures(spark: SparkSession, source_dir: str, paths: StreamPaths) -> DataFrame:
    """Failed PR attempts with owner and message as they arrive (stream-static join)."""
    q = read_stream(spark, source_dir, "pr_queue").where(F.col("status") == "FAIL")
    own = ownership(Extracts(spark, source_dir)).select(
        "repository_uid", "organization_slug", "tenant_uid"
    )
    out = q.join(own, "repository_uid").select(
        "id", "review_request_id", "tenant_uid", F.col("organization_slug").alias("organization"),
        "repository_uid", "created_on", json_text("meta", "message").alias("reason"),
    )
    _append_to_files(out, paths, "pr_failures")
    return _appended(spark, paths, out)


def stream_account_deletions(spark: SparkSession, source_dir: str, paths: StreamPaths) -> DataFrame:
    """Churn rows of ACCOUNT_DELETED events as they arrive; repeated events (same id) are
    dropped with streaming de-duplication state, and invalid JSON in a deletion event
    stops the stream."""
    e = read_stream(spark, source_dir, "event_log").where(F.col("event_type") == "ACCOUNT_DELETED")
    rows = deleted_account_rows(e.dropDuplicates(["id"])).select(
        F.col("event_id"), "user_name", "customer_id", "email", "churn_info",
        "account_created_dt", "account_deleted_dt",
    )
    _append_to_files(rows, paths, "account_deletions")
    return _appended(spark, paths, rows)


def stream_pr_latency(
    spark: SparkSession, source_dir: str, paths: StreamPaths, max_wait_hours: int = 24, delay_days: int = 1100,
    files_per_batch: int | None = None,
) -> DataFrame:
    """How long each pull request waited from its arrival to its first scan attempt.

    Two streams are joined on the pull request, each attempt at most ``max_wait_hours`` after the
    arrival. A row counts if its time lies at most ``delay_days`` behind the newest one read; state that
    no such row can need any more is dropped. The sink holds every matching attempt, and the result
    the earliest one per pull request, so repeated attempts change nothing.
    """
    arrivals = read_stream(spark, source_dir, "review_requests", files_per_batch).select(
        "id", "repository_uid", "listened_on"
    ).withWatermark("listened_on", f"{delay_days} days")
    attempts = read_stream(spark, source_dir, "pr_queue", files_per_batch).select(
        "review_request_id", "created_on"
    ).withWatermark("created_on", f"{delay_days} days")
    in_time = F.expr(f"created_on >= listened_on AND created_on <= listened_on + INTERVAL {int(max_wait_hours)} HOURS")
    matches = arrivals.join(attempts, (F.col("id") == F.col("review_request_id")) & in_time).drop("review_request_id")
    _append_to_files(matches, paths, "pr_latency")
    first = _appended(spark, paths, matches).groupBy("id").agg(
        F.min(F.struct("created_on", "repository_uid", "listened_on")).alias("first")
    )
    return first.select(
        "id", "first.repository_uid", "first.listened_on", F.col("first.created_on").alias("first_scan_on"),
        seconds_between("first.listened_on", "first.created_on").alias("wait_seconds"),
    )


# DuckDB statements of the streams' final results over a whole table.
STREAM_SCAN_STATUS_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', started_on))) AS window_start, status, count(*) AS scans
FROM scan_history WHERE started_on IS NOT NULL GROUP BY 1, 2
"""
STREAM_LATEST_USAGE_SQL = """
SELECT repository_uid, snapshot_time, snapshot_id,
       CAST(round(CAST(json_extract_string(data, '$.eloc') AS DECIMAL(38, 10)), 0) AS BIGINT) AS loc, snapshots
FROM (SELECT *, row_number() OVER (PARTITION BY repository_uid
             ORDER BY snapshot_time DESC, snapshot_id DESC, id DESC) AS rn,
             count(*) OVER (PARTITION BY repository_uid) AS snapshots
      FROM usage_snapshots)
WHERE rn = 1
"""
STREAM_STUCK_SCAN_ALERTS_SQL = """
SELECT q.scan_id, r.uid AS repository_uid, q.module_name, q.status, q.started_on, q.updated_on,
       o.slug AS organization_slug, t.uid AS tenant_uid,
       CAST(floor(epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00' - q.started_on) / 3600000000) AS BIGINT) AS scan_age
FROM scan_queue q
JOIN repositories r ON r.id = q.repository_id
JOIN organizations o ON r.organization_id = o.id
JOIN tenants t ON t.id = o.tenant_id
WHERE q.started_on <= TIMESTAMPTZ '2024-01-26 00:00:00+00'
"""
STREAM_PR_FAILURES_SQL = """
SELECT q.id, q.review_request_id, t.uid AS tenant_uid, o.slug AS organization, q.repository_uid,
       q.created_on, json_extract_string(q.meta, '$.message') AS reason
FROM pr_queue q
JOIN repositories r ON r.uid = q.repository_uid
JOIN organizations o ON r.organization_id = o.id
JOIN tenants t ON t.id = o.tenant_id
WHERE q.status = 'FAIL'
"""
STREAM_ACCOUNT_DELETIONS_SQL = """
SELECT DISTINCT id AS event_id,
       json_extract_string(metadata, '$.old_value.user_name') AS user_name,
       json_extract_string(metadata, '$.old_value.customer_id') AS customer_id,
       json_extract_string(metadata, '$.old_value.email') AS email,
       nullif(replace(replace(CAST(json_extract(metadata, '$.old_value.reasons') AS VARCHAR), '[', ''), ']', ''), 'null')
         AS churn_info,
       CAST(substr(json_extract_string(metadata, '$.old_value.created_dt'), 1, 10) AS DATE) AS account_created_dt,
       CAST(timezone('UTC', created_dt) AS DATE) AS account_deleted_dt
FROM event_log WHERE event_type = 'ACCOUNT_DELETED'
"""
STREAM_PR_LATENCY_SQL = """
SELECT r.id, r.repository_uid, r.listened_on, min(q.created_on) AS first_scan_on,
       epoch_us(min(q.created_on) - r.listened_on) / 1000000 AS wait_seconds
FROM (SELECT DISTINCT * FROM review_requests) r
JOIN pr_queue q ON q.review_request_id = r.id AND q.created_on BETWEEN r.listened_on AND r.listened_on + INTERVAL 24 HOUR
GROUP BY r.id, r.repository_uid, r.listened_on
"""


def _run(fn, job):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(spark, source_dir, StreamPaths.fresh(spark, job))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Run {fn.__name__} to completion over ``source_dir`` with a new checkpoint."
    return run


run_stream_scan_status_counts = _run(stream_scan_status_counts, "scan_status_counts")
run_stream_latest_usage = _run(stream_latest_usage, "latest_usage")
run_stream_stuck_scan_alerts = _run(stream_stuck_scan_alerts, "stuck_scan_alerts")
run_stream_pr_failures = _run(stream_pr_failures, "pr_failures")
run_stream_account_deletions = _run(stream_account_deletions, "account_deletions")
run_stream_pr_latency = _run(stream_pr_latency, "pr_latency")

"""Incremental loads, keyed merges and snapshot comparison for the mart.

All three publish through a :class:`~scanmart.sinks.SnapshotStore`: new data is written
to its own folder and becomes visible with one manifest append, so a run stopped midway
leaves nothing visible and a rerun starts from the last published state.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, checkpointed, new_work_dir, use_utc
from scanmart.plans.mart import LOADS, Mart, load_repository
from scanmart.schemas import MART_TABLES, mart_schema
from scanmart.sinks import SnapshotStore
from scanmart.sinks.snapshots import new_run_id
from scanmart.sources import Extracts

SCAN_COLUMNS = [c for c, _, _, _ in MART_TABLES["repository_scan_history"]]


def incremental_scan_history_load(
    extracts: Extracts, store: SnapshotStore, cfg: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Append to the mart scan history every distinct source row not loaded before.

    A row is new when no loaded row equals it in all source columns (NULLs equal). Only loaded
    rows that start within the extract's own time range are compared, so a small extract reads
    little of a long history. New rows become visible with one manifest row, which also holds
    the high-water mark (highest id and start loaded): a stopped run leaves neither rows nor
    mark, and a rerun appends exactly what is missing.
    Returns one row: scanned, appended, total.
    """
    spark, table = extracts.spark, "repository_scan_history"
    schema = mart_schema(table)
    batches = store.current(table)
    loaded = store.read(table, schema) if batches else spark.createDataFrame([], schema)
    source = extracts["scan_history"].select(*SCAN_COLUMNS)
    first, last, scanned = source.agg(
        F.min("started_on").cast("string"), F.max("started_on").cast("string"), F.count(F.lit(1))
    ).first()
    started = F.col("started_on")
    if first is None:
        within = started.isNull()
    else:
        within = started.isNull() | started.between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))
    known = loaded.where(within).select(*SCAN_COLUMNS)
    new_rows = source.distinct().join(known, [source[c].eqNullSafe(known[c]) for c in SCAN_COLUMNS], "left_anti")
    run_id = new_run_id(cfg.as_of)
    path, appended = store.write(table, new_rows.withColumn("last_job_date", cfg.as_of_ntz()), run_id)
    if appended:
        batch = spark.read.schema(schema).parquet(path)
        high = batch.agg(F.max("id"), F.max("started_on").cast("string")).first()
        marks = [tuple(json.loads(b["mark"])) for b in batches if b["mark"]] + [(high[0], high[1] or "")]
        mark = json.dumps([max(m[0] for m in marks), max(m[1] for m in marks)])
        store.publish([(table, run_id, path, appended)], cfg.as_of_text, kind="append", mark=mark)
    total = sum(b["rows"] for b in batches) + appended
    return spark.createDataFrame([(scanned, appended, total)], "scanned long, appended long, total long")


REPOSITORY_COLUMNS = [c for c, _, _, _ in MART_TABLES["repository"]]


def upsert_repositories(
    extracts: Extracts, store: SnapshotStore, cfg: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge the repository extract into the mart repository table by id.

    New ids are inserted, ids whose copied columns changed (NULLs equal) are replaced and
    stamped with as_of, unchanged ids keep their row and old stamp, and mart ids missing
    from the extract stay. The merged table is published as a new snapshot. Returns (id,
    action) with action 'insert', 'update' or 'same' for every extract id.
    """
    spark = extracts.spark
    schema = mart_schema("repository")
    if store.latest_path("repository") is None:
        current = spark.createDataFrame([], schema)
    else:
        current = store.read("repository", schema)
    incoming = load_repository(extracts, cfg).alias("n")
    old = current.alias("o")
    joined = incoming.join(old, F.col("n.id") == F.col("o.id"), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in REPOSITORY_COLUMNS])
    action = (
        F.when(F.col("n.id").isNull(), F.lit(None))
        .when(F.col("o.id").isNull(), F.lit("insert"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    marked = joined.withColumn("_action", action)
    take_new = F.col("_action").isin("insert", "update")
    merged = checkpointed(marked.select(
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in REPOSITORY_COLUMNS + ["last_job_date"]],
        "_action",
    ))
    run_id = new_run_id(cfg.as_of)
    path, rows = store.write("repository", merged.drop("_action"), run_id)
    store.publish([("repository", run_id, path, rows)], cfg.as_of_text)
    return merged.where(F.col("_action").isNotNull()).select("id", F.col("_action").alias("action"))


PR_QUEUE_COLUMNS = [
    "id", "review_request_id", "repository_uid", "status", "updated_on", "created_on",
    "session_id", "source_commit_id", "destination_commit_id", "meta",
]


def latest_pr_states(rows: DataFrame) -> DataFrame:
    """One row per attempt id: the greatest by updated_on, then created_on, then status,
    then meta (NULL lowest in each; the remaining columns decide only among otherwise
    equal rows). A grouped max over a struct: commutative, associative and idempotent,
    so merging is order-independent and repeatable, and pre-aggregates per task."""
    rank = ["updated_on", "created_on", "status", "meta"]
    rest = [c for c in PR_QUEUE_COLUMNS if c not in rank and c != "id"]
    best = rows.groupBy("id").agg(F.max(F.struct(*rank, *rest)).alias("b"))
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in PR_QUEUE_COLUMNS if c != "id"])


def upsert_pr_queue_latest(extracts: Extracts, store: SnapshotStore, run_id: str | None = None) -> DataFrame:
    """Merge the PR attempt extract into the keyed state table and publish the result."""
    spark = extracts.spark
    schema = extracts["pr_queue"].schema
    state = (
        store.read("pr_queue_latest", schema) if store.latest_path("pr_queue_latest")
        else spark.createDataFrame([], schema)
    )
    merged = latest_pr_states(state.unionByName(extracts["pr_queue"].select(*PR_QUEUE_COLUMNS)))
    run_id = run_id or new_run_id()
    path, rows = store.write("pr_queue_latest", merged, run_id)
    store.publish([("pr_queue_latest", run_id, path, rows)], "")
    return store.read("pr_queue_latest", schema, run_id)


def snapshot_diff(older: Mart, newer: Mart, tables=tuple(LOADS)) -> DataFrame:
    """Rows added and removed per mart table between two snapshots, comparing rows as
    multisets over all columns except last_job_date. One grouped count over the tagged
    union of both snapshots per table (NULLs group together), no join."""
    parts = []
    for t in tables:
        cols = [c for c, _, _, _ in MART_TABLES[t]]
        o = older[t].select(*cols, F.lit(1).alias("_o"), F.lit(0).alias("_n"))
        n = newer[t].select(*cols, F.lit(0).alias("_o"), F.lit(1).alias("_n"))
        per_row = o.unionByName(n).groupBy(*cols).agg(F.sum("_o").alias("o"), F.sum("_n").alias("n"))
        parts.append(
            per_row.agg(
                F.sum("o").alias("older_rows"),
                F.sum("n").alias("newer_rows"),
                F.sum(F.greatest(F.col("n") - F.col("o"), F.lit(0))).alias("added"),
                F.sum(F.greatest(F.col("o") - F.col("n"), F.lit(0))).alias("removed"),
            ).select(
                F.lit(t).alias("table"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("older_rows", "newer_rows", "added", "removed")],
            )
        )
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements of the first run against an empty mart or state table.
INCREMENTAL_SCAN_HISTORY_LOAD_SQL = """
SELECT (SELECT count(*) FROM scan_history) AS scanned,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM scan_history)) AS appended,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM scan_history)) AS total
"""
UPSERT_REPOSITORIES_SQL = "SELECT id, 'insert' AS action FROM repositories"
UPSERT_PR_QUEUE_LATEST_SQL = """
SELECT id, review_request_id, repository_uid, status, updated_on, created_on, session_id,
       source_commit_id, destination_commit_id, meta
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_on DESC NULLS LAST,
             created_on DESC NULLS LAST, status DESC NULLS LAST, meta DESC NULLS LAST) AS rn
      FROM pr_queue)
WHERE rn = 1
"""


def run_incremental_scan_history_load(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load into a new, empty mart scan history under the shared folder."""
    use_utc(spark)
    return incremental_scan_history_load(
        Extracts(spark, source_dir), SnapshotStore(spark, new_work_dir(spark, "mart")), cfg
    )


def run_upsert_repositories(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge into a new, empty mart repository table under the shared folder."""
    use_utc(spark)
    return upsert_repositories(Extracts(spark, source_dir), SnapshotStore(spark, new_work_dir(spark, "mart")), cfg)


def run_upsert_pr_queue_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge into a new, empty state table under the shared folder."""
    use_utc(spark)
    return upsert_pr_queue_latest(Extracts(spark, source_dir), SnapshotStore(spark, new_work_dir(spark, "state")))

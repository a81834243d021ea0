"""The scheduled jobs: mart refresh (and its resume), the two report bundles, mart table
creation, and the nightly run that strings them together for one run instant."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from scanmart.config import DEFAULT_CONFIG, RunConfig, new_work_dir, use_utc
from scanmart.plans import mart as mart_sql
from scanmart.plans import reports
from scanmart.plans.mart import LOADS, Mart
from scanmart.schemas import MART_TABLES, mart_columns, mart_schema
from scanmart.sinks import SnapshotStore, export_bundle
from scanmart.sinks.snapshots import new_run_id
from scanmart.sources import Extracts

log = logging.getLogger(__name__)

MART_ORDER = tuple(LOADS)

USAGE_SHEETS = ("Scan Details", "PR Details", "User Data Analysis", "Deleted Account Details")
QUEUE_SHEETS = (
    "Full Scan stuck Details",
    "PR scan stuck Details",
    "Fullscanfailed(currentweek)",
    "PRscanfailed(currentweek)",
)
JOBS = ("refresh_mart", "usage_reports", "queue_health_reports")


class RunFailed(RuntimeError):
    """Raised at the end of a job when some of its parts failed; carries the outcomes."""

    def __init__(self, message: str, outcomes: DataFrame):
        super().__init__(message)
        self.outcomes = outcomes


# --------------------------------------------------------------------------- mart refresh
def refresh_mart(
    extracts: Extracts,
    store: SnapshotStore,
    cfg: RunConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
    tables: Sequence[str] = MART_ORDER,
    raise_on_failure: bool = True,
    parallel_loads: int = 4,
) -> DataFrame:
    """Rebuild mart tables as one full refresh; returns (table, status, rows).

    Each table is written to its own run folder and published on its own, so one failing
    load (a constraint, invalid JSON, a non-numeric eloc) leaves that table's previous
    snapshot in place while the others refresh. With ``raise_on_failure`` the job ends in
    :class:`RunFailed` after every table has been tried.
    """
    spark = extracts.spark
    run_id = run_id or new_run_id(cfg.as_of)

    def load(table: str) -> tuple[str, str, int | None]:
        try:
            df = LOADS[table](extracts, cfg)
            path, rows = store.write(table, df, run_id)
            store.publish([(table, run_id, path, rows)], cfg.as_of_text)
            return table, "ok", rows
        except Exception as err:
            log.error("load of %s failed: %s", table, err)
            store.publish([(table, run_id, None, None)], cfg.as_of_text, kind="failed")
            return table, "failed", None

    # Tables are independent: their jobs are submitted concurrently so that small tables
    # do not leave the cluster idle; each publishes as soon as it is written.
    with ThreadPoolExecutor(max_workers=parallel_loads) as pool:
        outcomes = list(pool.map(load, tables))
    result = spark.createDataFrame(outcomes, "table string, status string, rows long")
    if raise_on_failure and any(s == "failed" for _, s, _ in outcomes):
        raise RunFailed("mart refresh failed for some tables", result)
    return result


def resume_refresh_mart(
    extracts: Extracts,
    store: SnapshotStore,
    run_id: str,
    cfg: RunConfig = DEFAULT_CONFIG,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Finish a stopped refresh run: tables already published for ``run_id`` are kept,
    the rest are built and published under the same run id.

    Returns (table, status, rows, reused). Partial output of the stopped attempt was never
    published, and each rebuilt table overwrites its unpublished run folder, so the end
    state equals one uninterrupted refresh with the same as_of.
    """
    spark = extracts.spark
    done = store.published_runs(run_id)
    missing = [t for t in MART_ORDER if t not in done]
    fresh = {}
    if missing:
        rebuilt = refresh_mart(extracts, store, cfg, run_id, missing, raise_on_failure=False)
        fresh = {r["table"]: (r["status"], r["rows"]) for r in rebuilt.collect()}
    outcomes = []
    for t in MART_ORDER:
        if t in done:
            outcomes.append((t, "ok", int(done[t]), True))
        else:
            status, rows = fresh[t]
            outcomes.append((t, status, rows, False))
    result = spark.createDataFrame(outcomes, "table string, status string, rows long, reused boolean")
    if raise_on_failure and any(o[1] == "failed" for o in outcomes):
        raise RunFailed("resumed mart refresh failed for some tables", result)
    return result


def published_mart(store: SnapshotStore) -> Mart:
    """The latest published snapshot of every mart table."""
    return Mart(lambda name: store.read(name, mart_schema(name)))


def create_mart_tables(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """Create each of the 14 mart tables that has no published snapshot as an empty table
    with its schema; existing tables and their rows are left untouched.

    Returns one row per column: (table, position, column, type, nullable).
    """
    published = {r["table"] for r in store.manifest().select("table").distinct().collect()}

    def create(table: str):
        path, rows = store.write(table, spark.createDataFrame([], mart_schema(table)), "created")
        return table, "created", path, rows

    missing = [t for t in MART_TABLES if t not in published]
    with ThreadPoolExecutor(max_workers=4) as pool:
        entries = list(pool.map(create, missing))
    if entries:
        store.publish(entries, "")
    rows = [
        (table, i + 1, name, type_, nullable)
        for table in MART_TABLES
        for i, (name, type_, nullable, _) in enumerate(mart_columns(table))
    ]
    return spark.createDataFrame(
        rows, "table string, position int, column string, type string, nullable boolean"
    )


# ------------------------------------------------------------------------ report bundles
def usage_report_frames(mart: Mart, cfg: RunConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    return dict(
        zip(
            USAGE_SHEETS,
            (
                reports.latest_scan(mart),
                reports.pr_outcomes(mart),
                reports.user_activity(mart, cfg),
                reports.churn(mart, cfg),
            ),
        )
    )


def queue_report_frames(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    return dict(
        zip(
            QUEUE_SHEETS,
            (
                reports.stuck_scans(extracts, cfg),
                reports.stuck_pr_scans(extracts, cfg),
                reports.failed_scans(extracts, cfg),
                reports.failed_pr_scans(extracts, cfg),
            ),
        )
    )


def usage_reports(mart: Mart, bundle_root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the four usage reports and export them as one bundle dated by as_of."""
    spark = mart["user"].sparkSession
    return export_bundle(spark, usage_report_frames(mart, cfg), bundle_root, cfg.bundle_date)


def queue_health_reports(extracts: Extracts, bundle_root: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the four queue-health reports and export them as one bundle dated by as_of."""
    return export_bundle(extracts.spark, queue_report_frames(extracts, cfg), bundle_root, cfg.bundle_date)


def daily_report_run(
    extracts: Extracts,
    mart_root: str,
    bundle_root: str,
    cfg: RunConfig = DEFAULT_CONFIG,
    enabled: Sequence[str] = ("queue_health_reports",),
    raise_on_failure: bool = True,
) -> DataFrame:
    """The nightly run for one as_of: enabled jobs in fixed order, each isolated.

    Returns (job, status, outputs). usage_reports reads the mart published by this run's
    refresh when that is enabled, otherwise the latest published mart (or, when none was
    ever published, the mart built directly from the extracts).
    """
    spark = extracts.spark
    unknown = set(enabled) - set(JOBS)
    if unknown:
        raise ValueError(f"unknown jobs: {sorted(unknown)}")
    store = SnapshotStore(spark, mart_root)
    run_id = new_run_id(cfg.as_of)
    outcomes = []
    for job in JOBS:
        if job not in enabled:
            continue
        try:
            if job == "refresh_mart":
                refresh_mart(extracts, store, cfg, run_id)
                outputs = len(MART_ORDER)
            elif job == "usage_reports":
                has_mart = store.manifest().limit(1).count() > 0
                mart = published_mart(store) if has_mart else Mart.built_from(extracts, cfg)
                outputs = usage_reports(mart, bundle_root, cfg).count()
            else:
                outputs = queue_health_reports(extracts, bundle_root, cfg).count()
            outcomes.append((job, "ok", int(outputs)))
        except Exception as err:
            log.error("job %s failed: %s", job, err)
            outcomes.append((job, "failed", 0))
    result = spark.createDataFrame(outcomes, "job string, status string, outputs int")
    if raise_on_failure and any(s == "failed" for _, s, _ in outcomes):
        raise RunFailed("nightly run failed", result)
    return result


# DuckDB statements of the job outcomes on the given extracts (every load succeeds).
def _count_sql(label: str, sql: str, status: bool = True) -> str:
    mid = "'ok' AS status, " if status else ""
    return f"SELECT '{label}' AS {'table' if status else 'report'}, {mid}count(*) AS rows FROM ({sql.strip()})"


REFRESH_MART_SQL = "\nUNION ALL\n".join(
    _count_sql(name, getattr(mart_sql, f"LOAD_{key.upper()}_SQL"))
    for name, key in [
        ("tenant", "tenant"), ("language", "language"), ("license_metrics", "license_metrics"),
        ("organization", "organization"), ("organization_user", "organization_user"),
        ("repository", "repository"), ("repository_language", "repository_language"),
        ("repository_scan_history", "repository_scan_history"), ("user", "user"),
        ("user_integration", "user_integration"), ("review_request_queue", "review_request_queue"),
        ("review_request", "review_request"), ("usage_history", "usage_history"),
        ("deleted_account_details", "deleted_accounts"),
    ]
)

QUEUE_HEALTH_REPORTS_SQL = "\nUNION ALL\n".join(
    _count_sql(sheet, sql, status=False)
    for sheet, sql in zip(
        QUEUE_SHEETS,
        (reports.STUCK_SCANS_SQL, reports.STUCK_PR_SCANS_SQL, reports.FAILED_SCANS_SQL, reports.FAILED_PR_SCANS_SQL),
    )
)


# ------------------------------------------------------------------------------ runners
def run_refresh_mart(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh a new mart under the shared folder and report each table's outcome."""
    use_utc(spark)
    store = SnapshotStore(spark, new_work_dir(spark, "mart"))
    return refresh_mart(Extracts(spark, source_dir), store, cfg)


def run_create_mart_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return create_mart_tables(spark, SnapshotStore(spark, new_work_dir(spark, "mart")))


def run_usage_reports(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    mart = Mart.built_from(Extracts(spark, source_dir), cfg)
    return usage_reports(mart, new_work_dir(spark, "bundles"), cfg)


def run_queue_health_reports(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return queue_health_reports(Extracts(spark, source_dir), new_work_dir(spark, "bundles"), cfg)


def run_daily_report_run(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return daily_report_run(
        Extracts(spark, source_dir), new_work_dir(spark, "mart"), new_work_dir(spark, "bundles"), cfg
    )

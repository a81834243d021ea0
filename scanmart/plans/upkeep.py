"""Upkeep of the mart from night to night: refreshes that write only what changed, expiry of old
snapshots, growth over time, rebuilds from flat relations, and a pseudonymized copy for analysts."""

from __future__ import annotations

import hashlib
import hmac
import logging
import os
import secrets
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, checkpointed, new_work_dir, use_utc
from scanmart.operators.numbering import number_rows
from scanmart.plans.mart import CHURN_ORDER, LOADS, Mart
from scanmart.plans.pipelines import MART_ORDER, RunFailed, refresh_mart
from scanmart.schemas import MART_TABLES, mart_schema
from scanmart.sinks import SnapshotStore
from scanmart.sinks.snapshots import new_run_id
from scanmart.sources import Extracts

log = logging.getLogger(__name__)

MAX_CHANGES = 30  # changes on top of a full snapshot, after which the table is written whole again
NUMBERED = "deleted_account_details"  # its ids are renumbered 1..n by every refresh


# ------------------------------------------------------------------- incremental refresh
def _surplus(old: DataFrame, gone: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Places of the stored rows to take away: as many copies of each row in ``gone`` as its surplus.

    Copies are counted per file first, so the copies of one row are never ranked in one task.
    """
    same = [old[c].eqNullSafe(gone[c]) for c in columns]
    copies = old.join(gone, same).select("_file", "_place", "change", "surplus")
    per_file = copies.groupBy("change", "_file").agg(F.count("*").alias("copies"))
    before = Window.partitionBy("change").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.select("change", "_file", F.coalesce(F.sum("copies").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("change", "_file").orderBy("_place"))
    ranked = copies.withColumn("rank", rank).join(per_file, ["change", "_file"])
    return ranked.where("before + rank <= surplus").select("_file", "_place")


def refresh_changes(extracts: Extracts, store: SnapshotStore, table: str, cfg: RunConfig, run_id: str) -> tuple[int, int, int]:
    """Bring one mart table up to date; returns the numbers of inserted, removed and kept rows.

    The stored table and a fresh load are compared as multisets, in one grouped count over all columns
    but the run stamp. Only rows whose counts differ are written: new copies, stamped with this run,
    and the places of surplus ones. Both become visible with one manifest row, so readers see
    the table as it was before or after, and a stopped run can simply be repeated.
    """
    spark, schema = extracts.spark, mart_schema(table)
    columns = [c for c, _, _, _ in MART_TABLES[table] if (table, c) != (NUMBERED, "id")]
    chain = store.current(table)
    places = "_file string, _place long"
    stored = store.located(table, schema) if chain else spark.createDataFrame([], schema).selectExpr("*", "'' AS _file", "0L AS _place")
    counted = lambda rows, old, new: rows.select(*columns, F.lit(old).alias("old"), F.lit(new).alias("new"))
    counts = counted(stored, 1, 0).unionByName(counted(LOADS[table](extracts, cfg), 0, 1)).groupBy(*columns).agg(
        (F.sum("new") - F.sum("old")).alias("more")
    )
    changed = checkpointed(counts.where("more <> 0").withColumn("change", F.monotonically_increasing_id()))
    inserted, removed = changed.agg(
        F.coalesce(F.sum(F.greatest("more", F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-F.col("more"), F.lit(0))), F.lit(0))
    ).first()
    before = sum(row["rows"] for row in chain)
    if chain and not inserted and not removed:
        store.publish([(table, run_id, None, 0)], cfg.as_of_text, kind="same")
        return 0, 0, before

    added = changed.where("more > 0").select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), "more"))).drop("col")
    added = added.withColumn("last_job_date", cfg.as_of_ntz())
    surplus = changed.where("more < 0").withColumn("surplus", -F.col("more"))
    gone = _surplus(stored, surplus, columns) if removed else spark.createDataFrame([], places)
    if chain and len(chain) <= MAX_CHANGES and table != NUMBERED:
        path, _ = store.write(table, added.select(*schema.names), run_id)
        places_path = store.write(table, gone, run_id)[0] if removed else None
        store.publish([(table, run_id, path, inserted - removed)], cfg.as_of_text, kind="append", removed=places_path)
        return inserted, removed, before - removed
    left = stored.join(gone, ["_file", "_place"], "left_anti").select(*columns, "last_job_date").unionByName(added)
    if table == NUMBERED:
        left = number_rows(left, [F.asc_nulls_last(c) for c in CHURN_ORDER], "id")
    path, rows = store.write(table, left.select(*schema.names), run_id)
    store.publish([(table, run_id, path, rows)], cfg.as_of_text)
    return inserted, removed, before - removed


def incremental_mart_refresh(
    extracts: Extracts,
    store: SnapshotStore,
    cfg: RunConfig = DEFAULT_CONFIG,
    tables: Sequence[str] = MART_ORDER,
    raise_on_failure: bool = True,
    parallel_loads: int = 4,
) -> DataFrame:
    """Bring all mart tables up to date with the extracts, writing only rows that changed.

    Afterwards each table holds what a full refresh would give, but unchanged rows keep the stamp of
    the run that brought them. Returns (table, inserted, removed, kept); a changed row is removed and
    inserted. A table whose load fails stays as it was and has null counts.
    """
    run_id = new_run_id(cfg.as_of)

    def load(table: str) -> tuple[str, int | None, int | None, int | None]:
        try:
            return table, *refresh_changes(extracts, store, table, cfg, run_id)
        except Exception as err:
            log.error("incremental load of %s failed: %s", table, err)
            store.publish([(table, run_id, None, None)], cfg.as_of_text, kind="failed")
            return table, None, None, None

    with ThreadPoolExecutor(max_workers=parallel_loads) as pool:
        outcomes = list(pool.map(load, tables))
    result = extracts.spark.createDataFrame(outcomes, "table string, inserted long, removed long, kept long")
    if raise_on_failure and any(inserted is None for _, inserted, _, _ in outcomes):
        raise RunFailed("incremental refresh failed for some tables", result)
    return result


# ------------------------------------------------------------------------ runs over time
def mart_growth_by_table(store: SnapshotStore) -> DataFrame:
    """Rows of every mart table after each refresh run, and the change from the run before.

    Reads the manifest only. A failed load has null rows; the next run then has the change from the
    latest run that published the table. Of runs for the same instant the last one counts.
    """
    by_table = Window.partitionBy("table").orderBy("published_at")
    runs = store.log().where((F.col("as_of") != "") & (F.col("kind") != "expired") & F.col("table").isin(*MART_TABLES))
    runs = runs.withColumn("load", F.sum(F.when(F.col("kind") == "full", 1).otherwise(0)).over(by_table))
    total = F.sum("rows").over(Window.partitionBy("table", "load").orderBy("published_at"))
    runs = runs.withColumn("rows", F.when(F.col("kind") != "failed", total))
    last = runs.groupBy("table", F.col("as_of").cast("timestamp").alias("as_of")).agg(F.max_by("rows", "published_at").alias("rows"))
    earlier = Window.partitionBy("table").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    return last.select("as_of", "table", "rows", (F.col("rows") - F.last("rows", ignorenulls=True).over(earlier)).alias("change"))


def expire_mart_snapshots(store: SnapshotStore, keep: int = 1, running: Collection[str] = ()) -> DataFrame:
    """Delete mart snapshots beyond the ``keep`` newest of each table.

    Returns (table, as_of, rows, expired) of every snapshot found. See :meth:`SnapshotStore.expire` for
    what is deleted: snapshots that other processes wrote stay in storage and are not marked expired.
    """
    found = [row for row in store.expire(keep, running) if row[0] in MART_TABLES]
    rows = store.spark.createDataFrame(found, "table string, as_of string, rows long, expired boolean")
    return rows.withColumn("as_of", F.expr("try_cast(as_of AS timestamp)"))


# ------------------------------------------------------------------------ flat relations
def refresh_mart_flat_sources(
    extracts: Extracts, folder: str, store: SnapshotStore, cfg: RunConfig = DEFAULT_CONFIG, parallel_writes: int = 4
) -> DataFrame:
    """Write the extracts as flat relations under ``folder``, and refresh the mart from these alone.

    Returns (table, status, rows) as :func:`refresh_mart` does.
    """
    relations = extracts.flat_relations()
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(lambda name: relations[name].write.parquet(os.path.join(folder, name)), relations))
    return refresh_mart(Extracts.from_relations(extracts.spark, folder), store, cfg)


# --------------------------------------------------------------------------- pseudonyms
# Columns with personal data. Columns of the same kind share their pseudonyms.
PERSONAL = {
    ("user", "email"): "email",
    ("deleted_account_details", "email"): "email",
    ("deleted_account_details", "user_name"): "user_name",
    ("deleted_account_details", "customer_id"): "customer_id",
}


def pseudonym(key: bytes, kind: str, text: str | Column) -> Column:
    """Keyed hash (HMAC-SHA-256) of a text column; null stays null.

    E-mails count as equal if they are after trimming and lower-casing. The key travels with the function's
    code, not as a value of the plan, so neither plans nor results show it.
    """

    def replace(texts: pa.Array) -> pa.Array:
        found: dict[str, str] = {}
        for text in set(texts.to_pylist()) - {None}:
            plain = text.strip().lower() if kind == "email" else text
            found[text] = hmac.new(key, f"{kind}:{plain}".encode(), hashlib.sha256).hexdigest()
        return pa.array([found.get(text) for text in texts.to_pylist()], pa.string())

    return F.arrow_udf(replace, "string")(text)


def pseudonymized_mart_copy(mart: Mart, store: SnapshotStore, key: bytes, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write all mart tables to another store, with personal data replaced by pseudonyms.

    The same key gives the same pseudonyms, so copies of different nights join; without it nobody can
    test a guessed original. Returns (table, column, filled, pseudonyms) of every replaced column.
    """
    if len(key) < 16:
        raise ValueError("the key needs at least 16 bytes")
    run_id = new_run_id(cfg.as_of)

    def copy(table: str) -> tuple[str, str, str, int]:
        rows = mart[table]
        for (name, column), kind in PERSONAL.items():
            if name == table:
                rows = rows.withColumn(column, pseudonym(key, kind, column))
        path, count = store.write(table, rows, run_id)
        return table, run_id, path, count

    with ThreadPoolExecutor(max_workers=4) as pool:
        store.publish(list(pool.map(copy, MART_ORDER)), cfg.as_of_text)
    counts = None
    for table, column in PERSONAL:
        own = store.read(table, mart_schema(table), run_id).groupBy(column).agg(F.count(column).alias("filled")).agg(
            F.coalesce(F.sum("filled"), F.lit(0)).alias("filled"), F.count(column).alias("pseudonyms")
        ).select(F.lit(table).alias("table"), F.lit(column).alias("column"), "filled", "pseudonyms")
        counts = own if counts is None else counts.unionByName(own)
    return counts


# ------------------------------------------------------------------------------ runners
def run_refresh_mart_flat_sources(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refresh a new mart from flat relations written under the shared folder."""
    use_utc(spark)
    store = SnapshotStore(spark, new_work_dir(spark, "mart"))
    return refresh_mart_flat_sources(Extracts(spark, source_dir), new_work_dir(spark, "relations"), store, cfg)


def run_pseudonymized_mart_copy(spark: SparkSession, source_dir: str, key: bytes | None = None) -> DataFrame:
    """Copy the mart built from the extracts to a new store; without a key, with a new one that nobody keeps."""
    use_utc(spark)
    mart = Mart.built_from(Extracts(spark, source_dir))
    return pseudonymized_mart_copy(mart, SnapshotStore(spark, new_work_dir(spark, "copy")), key or secrets.token_bytes(32))

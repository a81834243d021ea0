"""Published table snapshots with an append-only manifest.

Each write goes to its own folder ``<root>/<table>/run_id=<run>/attempt=<id>``; nothing
reads a folder until a manifest row names it, and no write ever replaces existing files. The manifest (``<root>/_manifest``) is a small JSON table
appended by one Spark job per publish, and a job's output files appear only when it
commits, so a table is published atomically, a failed or interrupted write stays
invisible, and the previously published snapshot remains the one readers see.
The store works on any Hadoop-compatible file system and needs no rename support.

A manifest row is a full snapshot, or a change: rows appended to the table, and a list of stored
rows that no longer count (their file and position, in a folder of its own). Readers leave those out,
so a small change to a large table writes little.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanmart.sinks.fs import delete_folder, path_exists

MANIFEST_SCHEMA = (
    "table string, run_id string, path string, rows long, as_of string, published_at string, kind string, mark string, "
    "removed string"
)
DATA_KINDS = ("full", "append")


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, str] = {}  # folders that this object wrote, with their run

    @property
    def manifest_path(self) -> str:
        return os.path.join(self.root, "_manifest")

    def table_path(self, table: str, run_id: str) -> str:
        return os.path.join(self.root, table, f"run_id={run_id}")

    def write(self, table: str, df: DataFrame, run_id: str, folders: str | None = None, rows: int | None = None) -> tuple[str, int]:
        """Write an unpublished snapshot and return (path, rows written).

        Every attempt writes a new folder under the run's folder and never replaces
        existing files; an attempt that stopped midway stays unpublished and unread.
        With ``folders``, every value of that column gets a folder of its own. Callers that know the
        number of rows can pass it, so that many small files need not be opened again.
        """
        path = os.path.join(self.table_path(table, run_id), f"attempt={uuid.uuid4().hex}")
        self._written[path] = run_id
        df.write.mode("errorifexists").parquet(path, partitionBy=folders)
        # Parquet footers hold row counts, so counting the written files reads no data.
        return path, rows if rows is not None else self.spark.read.schema(df.schema).parquet(path).count()

    def publish(
        self, entries: list[tuple[str, str, str | None, int | None]], as_of: str, kind: str = "full",
        mark: str | None = None, removed: str | None = None,
    ) -> None:
        """Publish (table, run_id, path, rows) entries in one atomic manifest append.

        kind 'full' replaces what readers see of a table, 'append' adds to it; ``removed`` is a folder
        with the places of stored rows that the entry takes away, and rows is then the difference.
        Entries of kind 'same', 'failed' and 'expired' hold no data: they record a load that changed
        nothing, a load that failed, and a snapshot that is no longer kept. ``mark`` is a
        note of the load's progress, published with its rows. Every append writes a folder of
        its own in the manifest, so jobs that publish at the same time don't meet.
        """
        now = datetime.now(timezone.utc).isoformat()
        rows = [(t, r, p, n, as_of, now, kind, mark, removed) for t, r, p, n in entries]
        entry = os.path.join(self.manifest_path, f"entry-{uuid.uuid4().hex}")
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.json(entry)

    def log(self) -> DataFrame:
        """Every manifest row: snapshots, changes, and records without data."""
        if not path_exists(self.spark, self.manifest_path):  # nothing published yet
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", True).json(self.manifest_path)

    def manifest(self) -> DataFrame:
        """Manifest rows whose data is still kept."""
        log = self.log()
        gone = log.where("kind = 'expired'").select("path")
        return log.where(F.col("kind").isin(*DATA_KINDS)).join(gone, "path", "left_anti").select(*log.columns)

    def published_runs(self, run_id: str) -> dict[str, int]:
        """Tables published for ``run_id`` and their row counts (manifest metadata only)."""
        rows = self.manifest().where(F.col("run_id") == run_id).select("table", "rows").collect()
        return {r["table"]: r["rows"] for r in rows}

    def latest_path(self, table: str, run_id: str | None = None) -> str | None:
        m = self.manifest().where(F.col("table") == table)
        if run_id is not None:
            m = m.where(F.col("run_id") == run_id)
        row = m.orderBy(F.desc("published_at")).select("path").first()
        return row["path"] if row else None

    def read(self, table: str, schema: StructType | None = None, run_id: str | None = None) -> DataFrame:
        """A table as it is now, or as a run left it."""
        return self.located(table, schema, run_id).drop("_file", "_place")

    def located(self, table: str, schema: StructType | None = None, run_id: str | None = None) -> DataFrame:
        """A table with the file and position of every row (columns _file and _place)."""
        entries = self.current(table, run_id)
        if not entries:
            raise FileNotFoundError(f"no published snapshot of {table!r} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(*(e["path"] for e in entries))
        rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
        removed = [e["removed"] for e in entries if e["removed"]]
        return rows.join(self.spark.read.parquet(*removed), ["_file", "_place"], "left_anti") if removed else rows

    def current(self, table: str, run_id: str | None = None) -> list[Row]:
        """Manifest rows that make up a table now: its newest full snapshot and later changes.

        With ``run_id``, those that made it up after that run.
        """
        rows = self.manifest().where(F.col("table") == table).orderBy("published_at").collect()
        if run_id is not None:
            rows = rows[: max((i + 1 for i, r in enumerate(rows) if r["run_id"] == run_id), default=0)]
        full = max((i for i, r in enumerate(rows) if r["kind"] != "append"), default=0)
        return rows[full:]

    def expired(self) -> DataFrame:
        """Published folders (table, path) that readers of the current tables no longer use."""
        newest = F.max(F.when(F.col("kind") != "append", F.col("published_at")))
        full = self.manifest().groupBy("table").agg(newest.alias("newest"))
        return self.manifest().join(full, "table").where("published_at < newest").select("table", "path")

    def expire(self, keep: int = 1, running: Collection[str] = ()) -> list[tuple[str, str, int, bool]]:
        """Delete snapshots beyond the ``keep`` newest of each table, and leftovers of stopped loads.

        Only folders that this object wrote are deleted. Snapshots of earlier processes stay in
        storage and are listed by :meth:`expired`, for whoever looks after the storage. A snapshot
        stays while a kept one builds on it. Folders of the runs named in ``running`` stay, too.
        Returns (table, as_of, rows, deleted) of every snapshot found. Snapshots are taken out of the
        manifest before their files go, so a stopped call can be repeated.
        """
        if keep < 1:
            raise ValueError("at least one snapshot of each table stays")
        tables: dict[str, list[Row]] = {}
        for row in self.manifest().orderBy("published_at").collect():
            tables.setdefault(row["table"], []).append(row)
        found, dropped, needed = [], [], set()
        for table, rows in tables.items():
            first = max(len(rows) - keep, 0)
            first = max((i for i in range(first + 1) if rows[i]["kind"] == "full"), default=0)
            total = 0
            for i, row in enumerate(rows):
                total = row["rows"] + (total if row["kind"] == "append" else 0)
                gone = i < first and row["path"] in self._written
                found.append((table, row["as_of"], total, gone))
                if gone:
                    dropped.append(row)
                else:
                    needed |= {row["path"], row["removed"]}
        for as_of in {row["as_of"] for row in dropped}:
            own = [(row["table"], row["run_id"], row["path"], None) for row in dropped if row["as_of"] == as_of]
            self.publish(own, as_of, kind="expired")
        for path, run_id in list(self._written.items()):
            if path not in needed and run_id not in running:
                delete_folder(self.spark, path)
                del self._written[path]
        return found


def new_run_id(as_of: datetime | None = None) -> str:
    stamp = (as_of or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"

"""History of the organizations: the packages, licenses and states that each had, and from when to when.

Every refresh overwrites the mart's organization table. The history is a stored table of its own that
takes in one run after the other, so it outlives the snapshots of the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from scanmart.config import checkpointed
from scanmart.schemas import MART_TABLES, mart_schema
from scanmart.sinks import SnapshotStore
from scanmart.sinks.snapshots import new_run_id

TABLE = "organization_history"
COLUMNS = [name for name, *_ in MART_TABLES["organization"]]
SCHEMA = StructType(
    [StructField(f.name, f.dataType) for f in mart_schema("organization") if f.name in COLUMNS]
    + [StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType())]
)
MAX_CHANGES = 30  # changes on top of a full table, after which it is written whole again


def add_run(history: SnapshotStore, organizations: DataFrame, as_of: str) -> None:
    """Compare one run's organization table with the rows that are valid so far, and store what changed.

    Rows that the run lacks end at ``as_of``, rows that it brings begin there; repeated rows count once.
    Both become visible at the same time. The cost is one join with the valid rows; earlier runs
    aren't read.
    """
    run_id, now, chain = new_run_id(), F.lit(as_of).cast("timestamp"), history.current(TABLE)
    if chain:
        stored = history.located(TABLE, SCHEMA)
    else:
        stored = history.spark.createDataFrame([], SCHEMA).selectExpr("*", "'' AS _file", "0L AS _place")
    valid, brought = stored.where("valid_to IS NULL"), organizations.select(COLUMNS).distinct()
    same = [valid[c].eqNullSafe(brought[c]) for c in COLUMNS]
    ended = checkpointed(valid.join(brought, same, "left_anti").withColumn("valid_to", now))
    begun = brought.join(valid, same, "left_anti").select("*", now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    changes = ended.select(SCHEMA.names).unionByName(begun)
    if chain and len(chain) <= MAX_CHANGES:
        path, rows = history.write(TABLE, changes, run_id)
        places, gone = history.write(TABLE, ended.select("_file", "_place"), run_id)
        history.publish([(TABLE, run_id, path, rows - gone)], as_of, kind="append", removed=places if gone else None)
    else:
        left = stored.join(ended, ["_file", "_place"], "left_anti").select(SCHEMA.names)
        history.publish([(TABLE, run_id, *history.write(TABLE, left.unionByName(changes), run_id))], as_of)


def update_organization_history(mart: SnapshotStore, history: SnapshotStore) -> DataFrame:
    """Add all runs of the mart that the history lacks, oldest first, and return the history.

    One row per organization row and unbroken series of runs that hold it: ``valid_from`` is the instant
    of the first run, ``valid_to`` that of the run that lacked it, null while it is valid. A run for an
    instant that the history already has changes nothing. Of several runs for one instant the last counts.
    Runs older than the newest in the history can't be added any more and raise ValueError.
    """
    added = {row["as_of"] for row in history.log().where(F.col("table") == TABLE).select("as_of").distinct().collect()}
    runs = {row["as_of"]: row["run_id"] for row in mart.manifest().where("table = 'organization'").orderBy("published_at").collect()}
    for as_of in sorted(set(runs) - added):
        if added and as_of < max(added):
            raise ValueError(f"the history already has runs after {as_of}")
        add_run(history, mart.read("organization", mart_schema("organization"), runs[as_of]), as_of)
        added.add(as_of)
    return history.read(TABLE, SCHEMA) if added else history.spark.createDataFrame([], SCHEMA)

"""Raw operational extracts.

One table per name: ``codes``, ``tenants``, ``organizations``, ``users``, ``repositories``,
``metering``, ``scan_history``, ``scan_queue``, ``review_requests``, ``pr_queue``,
``usage_snapshots`` and ``event_log``. Nested lists (licenses, members, integrations,
languages) stay nested in the extract and are flattened by the mart loads.

Reads are lazy: every job selects only the columns it needs and Spark prunes the Parquet
scan to them (``ReadSchema``) and pushes its filters into the scan (``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared types of the raw extracts (Spark DDL; timestamps are zoned, UTC).
RAW_SCHEMAS: dict[str, str] = {
    "codes": "kind string, id bigint, name string",
    "tenants": (
        "id bigint, uid string, created_dt timestamp, updated_dt timestamp, subdomain string, "
        "is_trial boolean, type string, "
        "licenses array<struct<package_id: bigint, created_dt: timestamp, expiry_dt: timestamp>>"
    ),
    "organizations": (
        "id bigint, uid string, name string, slug string, type string, status string, "
        "deleted_dt timestamp, tenant_id bigint, "
        "members array<struct<id: bigint, user_id: bigint, status: string, "
        "created_dt: timestamp, role_id: bigint>>"
    ),
    "users": (
        "id bigint, email string, created_dt timestamp, "
        "integrations array<struct<id: bigint, master_integration_id: bigint, status: string, "
        "created_dt: timestamp, updated_dt: timestamp, last_login_dt: timestamp, "
        "first_login_dt: timestamp>>"
    ),
    "repositories": (
        "id bigint, organization_id bigint, uid string, name string, has_snapshot boolean, "
        "created_dt timestamp, updated_dt timestamp, is_deleted boolean, repo_meta string, "
        "type string, languages array<struct<id: bigint, language_id: bigint>>"
    ),
    "metering": "id bigint, tenant_uid string, metric string, value float, ident string",
    "scan_history": (
        "id bigint, scan_id string, repository_id bigint, started_on timestamp, "
        "ended_on timestamp, current_step string, status string, is_completed boolean"
    ),
    "scan_queue": (
        "scan_id string, repository_id bigint, current_step string, status string, "
        "module_name string, started_on timestamp, updated_on timestamp"
    ),
    "review_requests": (
        "id bigint, review_request_id string, listened_on timestamp, repository_uid string"
    ),
    "pr_queue": (
        "id bigint, review_request_id bigint, repository_uid string, status string, "
        "updated_on timestamp, created_on timestamp, session_id string, "
        "source_commit_id string, destination_commit_id string, meta string"
    ),
    "usage_snapshots": (
        "id bigint, repository_uid string, tenant_uid string, snapshot_id bigint, "
        "snapshot_time timestamp, data string"
    ),
    "event_log": "id bigint, event_type string, metadata string, created_dt timestamp",
    "billing_accounts": "id bigint, user_id bigint, customer_id string, created_dt timestamp",
    "queue_snapshots": (
        "snapshot_on timestamp, scan_id string, repository_id bigint, current_step string, "
        "status string, module_name string, started_on timestamp, updated_on timestamp"
    ),
}

# Tables that feed the mart and its reports.
RAW_TABLES = tuple(t for t in RAW_SCHEMAS if t not in ("billing_accounts", "queue_snapshots"))

# Nested lists, and the flat relations of the operational database that hold the same entries, with the
# column that names the owner and the owner's column it refers to.
FLAT_TABLES = {
    ("tenants", "licenses"): ("license_info", "tenant_uid", "uid"),
    ("organizations", "members"): ("organization_user", "organization_id", "id"),
    ("users", "integrations"): ("user_integration", "user_id", "id"),
    ("repositories", "languages"): ("repository_language", "repository_id", "id"),
}
CODE_KINDS = ("package", "role", "language")  # lookup relations (id, name) of their own when flat


# Tables without codes that the mart is loaded from.
MART_SOURCES = (
    "tenants", "organizations", "users", "repositories", "metering", "scan_history", "review_requests", "pr_queue",
    "usage_snapshots", "event_log",
)


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


class Extracts:
    """Access to the raw tables of one extract.

    ``Extracts(spark, folder)`` reads ``folder/<table>.parquet``. ``Extracts.from_jdbc``
    reads the same tables from a relational database with partitioned, parallel reads.
    Each table is read with its declared schema so that every job sees stable types.
    With ``flat``, lists are not nested, as in the operational database: there are relations for
    their entries (FLAT_TABLES) and one per kind of code (CODE_KINDS), and no table has a list.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, reader=None, flat: bool = False):
        self.spark = spark
        self.flat = flat
        self.folder = folder
        self._reader = reader
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        if name not in self._cache:
            if self.flat and name == "codes":
                kinds = [self._reader(k).select(F.lit(k).alias("kind"), F.col("id").cast("long"), "name") for k in CODE_KINDS]
                df = kinds[0].unionByName(kinds[1]).unionByName(kinds[2])
            elif self._reader is not None:
                df = self._reader(name)
            else:
                df = self.spark.read.schema(raw_schema(name)).parquet(self.path(name))
            self._cache[name] = df
        return self._cache[name]

    def entries(self, name: str, column: str) -> DataFrame:
        """Entries of a nested list, one per row, with the id of the row that holds them."""
        relation, owner, refers_to = FLAT_TABLES[name, column]
        owner_id = {"tenant_uid": "tenant_id"}.get(owner, owner)
        if self.flat and refers_to == "id":
            return self._reader(relation)
        if self.flat:
            owners = self[name].select(F.col("id").alias(owner_id), F.col(refers_to).alias(owner))
            return self._reader(relation).join(owners, owner).drop(owner)
        return self._exploded(name, column, F.col("id").alias(owner_id))

    def _exploded(self, name: str, column: str, owner: Column) -> DataFrame:
        rows = self[name].select(owner, F.explode(column).alias("entry"))
        own = [f.name for f in rows.schema["entry"].dataType.fields]
        return rows.select(rows.columns[0], *(F.col(f"entry.{c}").alias(c) for c in own))

    def flat_relations(self) -> dict[str, DataFrame]:
        """The mart's source tables without nested lists, by name, as ``flat`` extracts read them.

        Null and empty lists give no rows; repeated entries stay.
        """
        lists = {name: column for name, column in FLAT_TABLES}
        relations = {k: self["codes"].where(F.col("kind") == k).select("id", "name") for k in CODE_KINDS}
        for (name, column), (relation, owner, refers_to) in FLAT_TABLES.items():
            relations[relation] = self._exploded(name, column, F.col(refers_to).alias(owner))
        for name in MART_SOURCES:
            relations[name] = self[name].drop(lists[name]) if name in lists else self[name]
        return relations

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    @classmethod
    def from_relations(cls, spark: SparkSession, folder: str) -> "Extracts":
        """Extracts read from flat relations, one Parquet table each under ``folder``."""
        return cls(spark, folder, lambda name: spark.read.parquet(os.path.join(folder, name)), flat=True)

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        table_names: dict[str, str] | None = None,
        partitioning: dict[str, tuple[str, int, int, int]] | None = None,
        fetchsize: int = 10_000,
    ) -> "Extracts":
        """Extracts read over JDBC, from the flat relations of the operational database.

        table_names maps a raw name to the database's table or subquery.
        partitioning maps a raw name to (column, lower, upper, partitions) so that large
        tables are read by many tasks in parallel ranges instead of one connection.
        """
        from scanmart.sources.jdbc import read_jdbc_table

        names = table_names or {}
        parts = partitioning or {}

        def reader(name: str) -> DataFrame:
            return read_jdbc_table(
                spark,
                url,
                names.get(name, name),
                properties or {},
                parts.get(name),
                fetchsize,
            )

        return cls(spark, None, reader, flat=True)

"""Mart loads: one function per mart table, each a lazy DataFrame conformed to the table's
schema and stamped with the run instant.

The loads flatten the nested lists of the raw extracts (licenses, members, integrations,
languages) with ``explode``, attach lookup names from ``codes`` (a fixed 51-row table,
broadcast), and never sort: row order in a table carries no meaning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, new_work_dir, use_utc
from scanmart.functions import rounded_eloc
from scanmart.functions.json import is_json
from scanmart.operators.conform import conform
from scanmart.operators.numbering import number_rows
from scanmart.schemas import mart_schema
from scanmart.sources import Extracts

DELETED_EVENT = "ACCOUNT_DELETED"

# Shape of the ACCOUNT_DELETED payload; reasons and created_dt stay as their JSON text.
DELETED_PAYLOAD = (
    "old_value struct<user_name: string, customer_id: string, email: string, "
    "reasons: string, created_dt: string>"
)


def codes_of(extracts: Extracts, kind: str) -> DataFrame:
    """Lookup rows of one kind ('package', 'role' or 'language'): id, name."""
    return extracts["codes"].where(F.col("kind") == kind).select("id", "name")


def load_tenant(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    t = extracts["tenants"].select(
        F.col("id").alias("tenant_id"),
        "uid", "created_dt", "updated_dt", "subdomain", "is_trial", "type",
    )
    return conform(t, "tenant", cfg.as_of_ntz())


def load_language(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(codes_of(extracts, "language"), "language", cfg.as_of_ntz())


def load_license_metrics(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    m = extracts["metering"].select(
        "id", "tenant_uid", "metric", F.nanvl("value", F.lit(None).cast("float")).alias("value"), "ident"
    )
    return conform(m, "license_metrics", cfg.as_of_ntz())


def tenant_licenses(extracts: Extracts) -> DataFrame:
    """One row per license entry: tenant_id, package_id, created_dt, expiry_dt."""
    return extracts.entries("tenants", "licenses").select("tenant_id", "package_id", "created_dt", "expiry_dt")


def load_organization(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per organization and distinct (package, license dates) of its tenant.

    Organizations whose tenant, license or package is missing produce nothing. Dates are
    cut to UTC midnight before the distinct, so licenses differing only in time of day
    collapse into one row.
    """
    packages = codes_of(extracts, "package").select(
        F.col("id").alias("package_id"), F.col("name").alias("package_name")
    )
    licenses = tenant_licenses(extracts).join(F.broadcast(packages), "package_id").select(
        "tenant_id",
        "package_name",
        F.to_date("created_dt").cast("timestamp_ntz").alias("license_created_date"),
        F.to_date("expiry_dt").cast("timestamp_ntz").alias("license_expiry_date"),
    ).distinct()
    orgs = extracts["organizations"].select(
        "id", "uid", "name", "slug", "type", "status",
        F.to_date("deleted_dt").cast("timestamp").alias("deleted_dt"),
        "tenant_id",
    )
    rows = orgs.dropDuplicates(["id"]).join(licenses, "tenant_id")
    return conform(rows, "organization", cfg.as_of_ntz())


def load_organization_user(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Memberships with their role name; memberships with an unknown role are dropped."""
    roles = codes_of(extracts, "role").select(
        F.col("id").alias("role_id"), F.col("name").alias("role_name")
    )
    members = extracts.entries("organizations", "members").select(
        "id", "organization_id", "user_id", "status", "created_dt", "role_id"
    )
    rows = members.join(F.broadcast(roles), "role_id").withColumn(
        "updated_dt", F.lit(None).cast("timestamp")
    )
    return conform(rows, "organization_user", cfg.as_of_ntz())


def load_repository(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(extracts["repositories"], "repository", cfg.as_of_ntz())


def load_repository_language(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(extracts.entries("repositories", "languages"), "repository_language", cfg.as_of_ntz())


def load_repository_scan_history(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(extracts["scan_history"], "repository_scan_history", cfg.as_of_ntz())


def load_user(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(extracts["users"], "user", cfg.as_of_ntz())


def load_user_integration(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(extracts.entries("users", "integrations"), "user_integration", cfg.as_of_ntz())


def load_review_request_queue(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(extracts["pr_queue"], "review_request_queue", cfg.as_of_ntz())


def load_review_request(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    return conform(extracts["review_requests"], "review_request", cfg.as_of_ntz())


def load_usage_history(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = extracts["usage_snapshots"].withColumn("loc", rounded_eloc("data"))
    return conform(rows, "usage_history", cfg.as_of_ntz())


def deletion_payload(schema: str = DELETED_PAYLOAD) -> Column:
    """The parsed metadata of an ACCOUNT_DELETED event (NULL for other event types).

    Parsing is strict: text that is not exactly one JSON value fails the job. The
    parse sits inside a CASE on the event type, so other events (whose metadata may be
    invalid) are never parsed, even when the optimizer merges or reorders filters.
    """
    return F.when(
        F.col("event_type") == DELETED_EVENT,
        F.when(
            F.col("metadata").isNull() | is_json(F.col("metadata")),
            F.from_json("metadata", schema, {"mode": "FAILFAST"}),
        ).otherwise(F.raise_error(F.concat(F.lit("invalid JSON in the metadata of event "), F.col("id").cast("string")))),
    )


def deleted_account_rows(event_log: DataFrame) -> DataFrame:
    """Churn rows of the ACCOUNT_DELETED events, before numbering.

    Columns: event id, event_type, user_name, customer_id, email, churn_info,
    account_created_dt, account_deleted_dt. The payload is parsed once with FAILFAST, so
    invalid JSON in a deletion event fails the job. ``churn_info`` is the reasons array as
    compact JSON text with every '[' and ']' removed (quotes and escapes kept);
    ``account_created_dt`` is the date written in the first ten characters of the payload's
    created_dt (any offset ignored); ``account_deleted_dt`` is the event's own UTC date.
    """
    events = event_log.where(F.col("event_type") == DELETED_EVENT)
    payload = deletion_payload().getField("old_value")
    return events.select(
        F.col("id").alias("event_id"),
        "event_type",
        payload.getField("user_name").alias("user_name"),
        payload.getField("customer_id").alias("customer_id"),
        payload.getField("email").alias("email"),
        F.translate(payload.getField("reasons"), "[]", "").alias("churn_info"),
        F.substring(payload.getField("created_dt"), 1, 10).cast("date").alias("account_created_dt"),
        F.to_date("created_dt").alias("account_deleted_dt"),
    )


CHURN_ORDER = (
    "account_deleted_dt", "account_created_dt", "customer_id", "email", "user_name", "churn_info",
)


def load_deleted_accounts(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churn rows numbered 1..n by deletion date, creation date, customer, e-mail, user name
    and reasons, NULLs last. Stored repeats of an event are kept as separate rows."""
    rows = deleted_account_rows(extracts["event_log"]).drop("event_id")
    numbered = number_rows(rows, [F.asc_nulls_last(c) for c in CHURN_ORDER], "id")
    return conform(numbered, "deleted_account_details", cfg.as_of_ntz())


# DuckDB statements of the loads over the raw extracts, with the default run instant.
_STAMP = "TIMESTAMP '2024-01-26 12:00:00' AS last_job_date"


def _utc_midnight(col: str) -> str:
    return f"CAST(CAST(timezone('UTC', {col}) AS DATE) AS TIMESTAMP)"


LOAD_TENANT_SQL = f"""
SELECT id AS tenant_id, uid, created_dt, updated_dt, subdomain, is_trial, type, {_STAMP} FROM tenants
"""
LOAD_LANGUAGE_SQL = f"SELECT id, name, {_STAMP} FROM codes WHERE kind = 'language'"
LOAD_LICENSE_METRICS_SQL = f"""
SELECT id, tenant_uid, metric, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, ident, {_STAMP}
FROM metering
"""
LOAD_ORGANIZATION_SQL = f"""
SELECT DISTINCT o.id, o.uid, o.name, o.slug, o.type, o.status,
       timezone('UTC', {_utc_midnight('o.deleted_dt')}) AS deleted_dt, o.tenant_id, c.name AS package_name,
       {_utc_midnight('l.lic.created_dt')} AS license_created_date,
       {_utc_midnight('l.lic.expiry_dt')} AS license_expiry_date, {_STAMP}
FROM organizations o
JOIN (SELECT id AS tid, unnest(licenses) AS lic FROM tenants) l ON l.tid = o.tenant_id
JOIN codes c ON c.kind = 'package' AND c.id = l.lic.package_id
"""
LOAD_ORGANIZATION_USER_SQL = f"""
SELECT m.m.id AS id, m.organization_id, m.m.user_id AS user_id, m.m.status AS status,
       m.m.created_dt AS created_dt, c.name AS role_name, CAST(NULL AS TIMESTAMPTZ) AS updated_dt, {_STAMP}
FROM (SELECT id AS organization_id, unnest(members) AS m FROM organizations) m
JOIN codes c ON c.kind = 'role' AND c.id = m.m.role_id
"""
LOAD_REPOSITORY_SQL = f"""
SELECT id, organization_id, uid, name, has_snapshot, created_dt, updated_dt, is_deleted, repo_meta, type,
       {_STAMP}
FROM repositories
"""
LOAD_REPOSITORY_LANGUAGE_SQL = f"""
SELECT e.l.id AS id, e.repository_id, e.l.language_id AS language_id, {_STAMP}
FROM (SELECT id AS repository_id, unnest(languages) AS l FROM repositories) e
"""
LOAD_REPOSITORY_SCAN_HISTORY_SQL = f"""
SELECT id, scan_id, repository_id, started_on, ended_on, current_step, status, is_completed, {_STAMP}
FROM scan_history
"""
LOAD_USER_SQL = f"SELECT id, email, created_dt, {_STAMP} FROM users"
LOAD_USER_INTEGRATION_SQL = f"""
SELECT e.i.id AS id, e.user_id, e.i.master_integration_id AS master_integration_id, e.i.status AS status,
       e.i.created_dt AS created_dt, e.i.updated_dt AS updated_dt, e.i.last_login_dt AS last_login_dt,
       e.i.first_login_dt AS first_login_dt, {_STAMP}
FROM (SELECT id AS user_id, unnest(integrations) AS i FROM users) e
"""
LOAD_REVIEW_REQUEST_QUEUE_SQL = f"""
SELECT id, review_request_id, repository_uid, status, updated_on, created_on, {_STAMP} FROM pr_queue
"""
LOAD_REVIEW_REQUEST_SQL = f"""
SELECT id, review_request_id, listened_on, repository_uid, {_STAMP} FROM review_requests
"""
LOAD_USAGE_HISTORY_SQL = f"""
SELECT id, repository_uid, tenant_uid, snapshot_id, snapshot_time,
       CAST(round(CAST(json_extract_string(data, '$.eloc') AS DECIMAL(38, 19)), 0) AS BIGINT) AS loc, {_STAMP}
FROM usage_snapshots
"""
LOAD_DELETED_ACCOUNTS_SQL = f"""
WITH d AS (
  SELECT event_type,
         json_extract_string(metadata, '$.old_value.user_name') AS user_name,
         json_extract_string(metadata, '$.old_value.customer_id') AS customer_id,
         json_extract_string(metadata, '$.old_value.email') AS email,
         nullif(replace(replace(CAST(json_extract(metadata, '$.old_value.reasons') AS VARCHAR), '[', ''), ']', ''), 'null')
           AS churn_info,
         CAST(substr(json_extract_string(metadata, '$.old_value.created_dt'), 1, 10) AS DATE) AS account_created_dt,
         CAST(timezone('UTC', created_dt) AS DATE) AS account_deleted_dt
  FROM event_log WHERE event_type = 'ACCOUNT_DELETED')
SELECT row_number() OVER (ORDER BY account_deleted_dt NULLS LAST, account_created_dt NULLS LAST,
         customer_id NULLS LAST, email NULLS LAST, user_name NULLS LAST, churn_info NULLS LAST) AS id,
       event_type, user_name, customer_id, email, churn_info, account_created_dt, account_deleted_dt, {_STAMP}
FROM d
"""


LOADS: dict[str, Callable[[Extracts, RunConfig], DataFrame]] = {
    "tenant": load_tenant,
    "language": load_language,
    "license_metrics": load_license_metrics,
    "organization": load_organization,
    "organization_user": load_organization_user,
    "repository": load_repository,
    "repository_language": load_repository_language,
    "repository_scan_history": load_repository_scan_history,
    "user": load_user,
    "user_integration": load_user_integration,
    "review_request_queue": load_review_request_queue,
    "review_request": load_review_request,
    "usage_history": load_usage_history,
    "deleted_account_details": load_deleted_accounts,
}


class Mart:
    """The 14 mart tables, either built lazily from extracts or read from a published
    snapshot. ``mart[name]`` returns a DataFrame."""

    def __init__(self, tables: Callable[[str], DataFrame]):
        self._get = tables
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in LOADS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = self._get(name)
        return self._cache[name]

    @classmethod
    def built_from(cls, extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> "Mart":
        return cls(lambda name: LOADS[name](extracts, cfg))


def _runner(table: str):
    def run(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
        from scanmart.sinks import SnapshotStore
        from scanmart.sinks.snapshots import new_run_id

        use_utc(spark)
        store = SnapshotStore(spark, new_work_dir(spark, "mart"))
        run_id = new_run_id(cfg.as_of)
        path, rows = store.write(table, LOADS[table](Extracts(spark, source_dir), cfg), run_id)
        store.publish([(table, run_id, path, rows)], cfg.as_of_text)
        return store.read(table, mart_schema(table))

    run.__name__ = f"run_load_{table}"
    run.__doc__ = (
        f"Build the mart {table!r} table from the extracts in ``source_dir``, publish it as "
        "a full refresh in a new mart under the shared folder, and return it as published."
    )
    return run


run_load_tenant = _runner("tenant")
run_load_language = _runner("language")
run_load_license_metrics = _runner("license_metrics")
run_load_organization = _runner("organization")
run_load_organization_user = _runner("organization_user")
run_load_repository = _runner("repository")
run_load_repository_language = _runner("repository_language")
run_load_repository_scan_history = _runner("repository_scan_history")
run_load_user = _runner("user")
run_load_user_integration = _runner("user_integration")
run_load_review_request_queue = _runner("review_request_queue")
run_load_review_request = _runner("review_request")
run_load_usage_history = _runner("usage_history")
run_load_deleted_accounts = _runner("deleted_account_details")

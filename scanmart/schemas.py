"""Schemas of the 14 mart tables.

Each column is (name, Spark type, nullable, max characters or None). Ids and id references
are 64-bit because source ids are. Every table ends with ``last_job_date timestamp_ntz``,
the run instant that loaded the row.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

SPARK_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "float": FloatType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "date": DateType(),
}

Column = tuple[str, str, bool, int | None]

MART_TABLES: dict[str, list[Column]] = {
    "user": [
        ("id", "bigint", False, None),
        ("email", "string", True, 255),
        ("created_dt", "timestamp", True, None),
    ],
    "repository": [
        ("id", "bigint", False, None),
        ("organization_id", "bigint", True, None),
        ("uid", "string", True, 50),
        ("name", "string", True, 255),
        ("has_snapshot", "boolean", True, None),
        ("created_dt", "timestamp", True, None),
        ("updated_dt", "timestamp", True, None),
        ("is_deleted", "boolean", True, None),
        ("repo_meta", "string", True, None),
        ("type", "string", True, None),
    ],
    "organization": [
        ("id", "bigint", False, None),
        ("uid", "string", True, 50),
        ("name", "string", True, None),
        ("slug", "string", True, None),
        ("type", "string", True, 255),
        ("status", "string", True, 50),
        ("deleted_dt", "timestamp", True, None),
        ("tenant_id", "bigint", True, None),
        ("package_name", "string", True, None),
        ("license_created_date", "timestamp_ntz", True, None),
        ("license_expiry_date", "timestamp_ntz", True, None),
    ],
    "organization_user": [
        ("id", "bigint", False, None),
        ("organization_id", "bigint", True, None),
        ("user_id", "bigint", True, None),
        ("status", "string", True, 50),
        ("created_dt", "timestamp", True, None),
        ("role_name", "string", True, None),
        ("updated_dt", "timestamp", True, None),
    ],
    "user_integration": [
        ("id", "bigint", False, None),
        ("user_id", "bigint", True, None),
        ("master_integration_id", "bigint", True, None),
        ("status", "string", True, 50),
        ("created_dt", "timestamp", True, None),
        ("updated_dt", "timestamp", True, None),
        ("last_login_dt", "timestamp", True, None),
        ("first_login_dt", "timestamp", True, None),
    ],
    "repository_scan_history": [
        ("id", "bigint", False, None),
        ("scan_id", "string", True, 50),
        ("repository_id", "bigint", True, None),
        ("started_on", "timestamp", True, None),
        ("ended_on", "timestamp", True, None),
        ("current_step", "string", True, None),
        ("status", "string", True, 100),
        ("is_completed", "boolean", True, None),
    ],
    "repository_language": [
        ("id", "bigint", False, None),
        ("repository_id", "bigint", True, None),
        ("language_id", "bigint", True, None),
    ],
    "language": [
        ("id", "bigint", False, None),
        ("name", "string", True, None),
    ],
    "license_metrics": [
        ("id", "bigint", False, None),
        ("tenant_uid", "string", True, None),
        ("metric", "string", True, None),
        ("value", "float", True, None),
        ("ident", "string", True, None),
    ],
    "review_request_queue": [
        ("id", "bigint", False, None),
        ("review_request_id", "bigint", True, None),
        ("repository_uid", "string", True, 50),
        ("status", "string", True, 50),
        ("updated_on", "timestamp", True, None),
        ("created_on", "timestamp", True, None),
    ],
    "review_request": [
        ("id", "bigint", False, None),
        ("review_request_id", "string", False, 255),
        ("listened_on", "timestamp", True, None),
        ("repository_uid", "string", True, 50),
    ],
    "usage_history": [
        ("id", "bigint", False, None),
        ("repository_uid", "string", False, 50),
        ("tenant_uid", "string", False, 50),
        ("snapshot_id", "bigint", False, None),
        ("snapshot_time", "timestamp", False, None),
        ("loc", "bigint", True, None),
    ],
    "deleted_account_details": [
        ("id", "bigint", False, None),
        ("event_type", "string", True, None),
        ("user_name", "string", True, None),
        ("customer_id", "string", True, None),
        ("email", "string", True, None),
        ("churn_info", "string", True, None),
        ("account_created_dt", "date", True, None),
        ("account_deleted_dt", "date", True, None),
    ],
    "tenant": [
        ("tenant_id", "bigint", False, None),
        ("uid", "string", True, 50),
        ("created_dt", "timestamp", True, None),
        ("updated_dt", "timestamp", True, None),
        ("subdomain", "string", True, None),
        ("is_trial", "boolean", True, None),
        ("type", "string", True, 150),
    ],
}

AUDIT_COLUMN: Column = ("last_job_date", "timestamp_ntz", True, None)


def mart_columns(table: str) -> list[Column]:
    """The table's columns including the trailing audit column."""
    return MART_TABLES[table] + [AUDIT_COLUMN]


def mart_schema(table: str) -> StructType:
    return StructType(
        [
            StructField(name, SPARK_TYPES[type_], nullable)
            for name, type_, nullable, _ in mart_columns(table)
        ]
    )

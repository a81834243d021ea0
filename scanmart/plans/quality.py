"""Data-quality jobs over the raw extracts: referential checks and rule validation with a
quarantine of offending rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scanmart.config import new_work_dir, stored, use_utc
from scanmart.functions.json import is_json
from scanmart.sources import Extracts
from scanmart.sources.extracts import RAW_TABLES


# ------------------------------------------------------------------------ references
def check_references(extracts: Extracts) -> DataFrame:
    """Rows (or list entries) with a non-null reference, and those matching no parent,
    for every reference between the raw tables.

    All references are checked in one plan: child values of every reference are tagged
    with the reference and its parent key set and counted per distinct value (so a value
    repeated millions of times is one row), then joined once to the tagged distinct
    parent keys and summed per reference. Keys are compared as text, which is exact for
    the integer ids and the uids alike.
    """
    e = extracts

    def code(kind: str) -> DataFrame:
        return e["codes"].where(F.col("kind") == kind).select(F.col("id").alias("v"))

    parents = {
        "tenants.id": e["tenants"].select(F.col("id").alias("v")),
        "tenants.uid": e["tenants"].select(F.col("uid").alias("v")),
        "users.id": e["users"].select(F.col("id").alias("v")),
        "codes.role": code("role"),
        "codes.package": code("package"),
        "codes.language": code("language"),
        "organizations.id": e["organizations"].select(F.col("id").alias("v")),
        "repositories.id": e["repositories"].select(F.col("id").alias("v")),
        "repositories.uid": e["repositories"].select(F.col("uid").alias("v")),
        "review_requests.id": e["review_requests"].select(F.col("id").alias("v")),
    }
    children = [
        ("organizations.tenant_id", e["organizations"].select(F.col("tenant_id").alias("v")), "tenants.id"),
        ("organizations.members.user_id",
         e["organizations"].select(F.explode("members.user_id").alias("v")), "users.id"),
        ("organizations.members.role_id",
         e["organizations"].select(F.explode("members.role_id").alias("v")), "codes.role"),
        ("tenants.licenses.package_id",
         e["tenants"].select(F.explode("licenses.package_id").alias("v")), "codes.package"),
        ("repositories.organization_id",
         e["repositories"].select(F.col("organization_id").alias("v")), "organizations.id"),
        ("repositories.languages.language_id",
         e["repositories"].select(F.explode("languages.language_id").alias("v")), "codes.language"),
        ("scan_history.repository_id", e["scan_history"].select(F.col("repository_id").alias("v")), "repositories.id"),
        ("scan_queue.repository_id", e["scan_queue"].select(F.col("repository_id").alias("v")), "repositories.id"),
        ("review_requests.repository_uid",
         e["review_requests"].select(F.col("repository_uid").alias("v")), "repositories.uid"),
        ("pr_queue.repository_uid", e["pr_queue"].select(F.col("repository_uid").alias("v")), "repositories.uid"),
        ("usage_snapshots.repository_uid",
         e["usage_snapshots"].select(F.col("repository_uid").alias("v")), "repositories.uid"),
        ("metering.ident",
         e["metering"].where(F.col("metric") == "loc").select(F.col("ident").alias("v")), "repositories.uid"),
        ("metering.tenant_uid", e["metering"].select(F.col("tenant_uid").alias("v")), "tenants.uid"),
        ("usage_snapshots.tenant_uid", e["usage_snapshots"].select(F.col("tenant_uid").alias("v")), "tenants.uid"),
        ("pr_queue.review_request_id",
         e["pr_queue"].select(F.col("review_request_id").alias("v")), "review_requests.id"),
    ]
    values = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(name).alias("child"), F.lit(parent).alias("parent"), F.col("v").cast("string").alias("v"))
            for name, df, parent in children
        ],
    ).where(F.col("v").isNotNull())
    per_value = values.groupBy("child", "parent", "v").agg(F.count(F.lit(1)).alias("n"))
    keys = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("parent"), F.col("v").cast("string").alias("v")) for name, df in parents.items()],
    ).where(F.col("v").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    counted = per_value.join(keys, ["parent", "v"], "left").groupBy("child").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("n")).otherwise(F.lit(0))).alias("orphans"),
    )
    names = e.spark.createDataFrame([(name,) for name, _, _ in children], "child string")
    return names.join(counted, "child", "left").select(
        "child",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"),
    )


def _ref_sql(name: str, child: str, parent: str) -> str:
    return (
        f"SELECT '{name}' AS child, count(*) AS rows, "
        f"count(*) FILTER (WHERE v NOT IN (SELECT v FROM ({parent}) WHERE v IS NOT NULL)) AS orphans "
        f"FROM ({child}) WHERE v IS NOT NULL"
    )


CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    _ref_sql(n, c, p)
    for n, c, p in [
        ("organizations.tenant_id", "SELECT tenant_id AS v FROM organizations", "SELECT id AS v FROM tenants"),
        ("organizations.members.user_id", "SELECT unnest(members).user_id AS v FROM organizations", "SELECT id AS v FROM users"),
        ("organizations.members.role_id", "SELECT unnest(members).role_id AS v FROM organizations", "SELECT id AS v FROM codes WHERE kind = 'role'"),
        ("tenants.licenses.package_id", "SELECT unnest(licenses).package_id AS v FROM tenants", "SELECT id AS v FROM codes WHERE kind = 'package'"),
        ("repositories.organization_id", "SELECT organization_id AS v FROM repositories", "SELECT id AS v FROM organizations"),
        ("repositories.languages.language_id", "SELECT unnest(languages).language_id AS v FROM repositories", "SELECT id AS v FROM codes WHERE kind = 'language'"),
        ("scan_history.repository_id", "SELECT repository_id AS v FROM scan_history", "SELECT id AS v FROM repositories"),
        ("scan_queue.repository_id", "SELECT repository_id AS v FROM scan_queue", "SELECT id AS v FROM repositories"),
        ("review_requests.repository_uid", "SELECT repository_uid AS v FROM review_requests", "SELECT uid AS v FROM repositories"),
        ("pr_queue.repository_uid", "SELECT repository_uid AS v FROM pr_queue", "SELECT uid AS v FROM repositories"),
        ("usage_snapshots.repository_uid", "SELECT repository_uid AS v FROM usage_snapshots", "SELECT uid AS v FROM repositories"),
        ("metering.ident", "SELECT ident AS v FROM metering WHERE metric = 'loc'", "SELECT uid AS v FROM repositories"),
        ("metering.tenant_uid", "SELECT tenant_uid AS v FROM metering", "SELECT uid AS v FROM tenants"),
        ("usage_snapshots.tenant_uid", "SELECT tenant_uid AS v FROM usage_snapshots", "SELECT uid AS v FROM tenants"),
        ("pr_queue.review_request_id", "SELECT review_request_id AS v FROM pr_queue", "SELECT id AS v FROM review_requests"),
    ]
)


# ------------------------------------------------------------------------ validation
# Character limits of the mart columns each raw column feeds.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "tenants": {"uid": 50, "type": 150},
    "organizations": {"uid": 50, "type": 255, "status": 50, "members.status": 50},
    "users": {"email": 255, "integrations.status": 50},
    "repositories": {"uid": 50, "name": 255},
    "scan_history": {"scan_id": 50, "status": 100},
    "review_requests": {"review_request_id": 255, "repository_uid": 50},
    "pr_queue": {"repository_uid": 50, "status": 50},
    "usage_snapshots": {"repository_uid": 50, "tenant_uid": 50},
}
JSON_COLUMNS: dict[str, str] = {
    "repositories": "repo_meta",
    "pr_queue": "meta",
    "usage_snapshots": "data",
    "event_log": "metadata",
}


def _failures(table: str, df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, rule, failing-condition) for one raw table; conditions count per row, or per
    list entry for nested columns (as the number of failing entries)."""
    first = df.columns[0]
    rules: list[tuple[str, str, Column]] = [(first, "null_key", F.col(first).isNull().cast("int"))]
    for nested in df.schema.fields:
        if isinstance(nested.dataType, ArrayType) and "id" in nested.dataType.elementType.names:
            entries = F.coalesce(F.col(nested.name), F.array())
            rules.append((f"{nested.name}.id", "null_key", F.size(F.filter(entries, lambda x: x["id"].isNull()))))
    for col, limit in LENGTH_LIMITS.get(table, {}).items():
        if "." in col:
            parent, field = col.split(".")
            entries = F.coalesce(F.col(parent), F.array())
            bad = F.size(F.filter(entries, lambda x: F.char_length(x[field]) > limit))
        else:
            bad = (F.char_length(F.col(col)) > limit).cast("int")
        rules.append((col, "too_long", F.coalesce(bad, F.lit(0))))
    if table in JSON_COLUMNS:
        col = JSON_COLUMNS[table]
        rules.append((col, "bad_json", (F.col(col).isNotNull() & ~is_json(F.col(col))).cast("int")))
    if table == "metering":
        rules.append(("value", "nan", F.coalesce(F.isnan("value").cast("int"), F.lit(0))))
    return rules


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows stored more than once, with their number of copies ``n``.

    Two phases keep the shuffle small: a 64-bit hash of every row is counted first
    (8 bytes per row, combined map-side), and only rows whose hash occurs more than once
    are compared in full, which also settles hash collisions exactly. The repeated hashes
    are stored in between: their size is then known, so they are sent to the rows of a large
    table, and its rows are not shuffled to find the few repeated ones.
    """
    hashed = df.withColumn("_h", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).select("_h")
    candidates = hashed.join(stored(repeated), "_h", "left_semi").drop("_h")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def validate_raw_tables(extracts: Extracts, quarantine_dir: str | None = None) -> DataFrame:
    """Count rule failures per raw table, column and rule; optionally write the failing
    rows (table, column, rule, the row as JSON) to ``quarantine_dir``. Source tables are
    only read.

    Rules: null_key (first column NULL), too_long (text longer than its mart column
    allows; characters, not bytes; list entries counted one by one), bad_json (non-null
    JSON text that does not parse), nan (metering.value is NaN) and duplicate_row (the
    extra copies of a row stored more than once, from :func:`duplicate_rows`).

    Each table is scanned once for its row rules: every row yields one record per rule it
    breaks (with the number of offending entries), so the quarantine is written in a
    single pass and the counts are then read back from it.
    """
    spark = extracts.spark
    with ThreadPoolExecutor(max_workers=4) as pool:
        repeated = dict(zip(RAW_TABLES, pool.map(lambda table: duplicate_rows(extracts[table]), RAW_TABLES)))
    records = []
    for table in RAW_TABLES:
        df = extracts[table]
        rules = _failures(table, df)
        checks = F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(r).alias("rule"), cond.cast("long").alias("bad"))
            for c, r, cond in rules
        ])
        broken = df.select(
            F.explode(F.filter(checks, lambda x: x["bad"] > 0)).alias("x"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        ).select(F.lit(table).alias("table"), "x.column", "x.rule", "x.bad", "row")
        dup = repeated[table].select(
            F.lit(table).alias("table"), F.lit("*").alias("column"), F.lit("duplicate_row").alias("rule"),
            (F.col("n") - 1).alias("bad"), F.to_json(F.struct(*df.columns)).alias("row"),
        )
        records.append(broken.unionByName(dup))
    failures = reduce(DataFrame.unionByName, records)
    if quarantine_dir is not None:
        failures.write.mode("error").partitionBy("table").parquet(quarantine_dir)
        failures = spark.read.schema(failures.schema).parquet(quarantine_dir)
    return failures.groupBy("table", "column", "rule").agg(F.sum("bad").cast("long").alias("bad_rows"))


def run_check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return check_references(Extracts(spark, source_dir))


def run_validate_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the extracts and quarantine failing rows under the shared folder."""
    use_utc(spark)
    return validate_raw_tables(Extracts(spark, source_dir), new_work_dir(spark, "quarantine"))

"""The eight reports.

Usage reports (over the mart): latest scan per repository, PR outcomes per repository, user
activity per membership, and churned accounts. Queue-health reports (over the raw
operational tables, at the run instant): stuck full scans, stuck PR scans, and this week's
failed full and PR scans.

``*_SQL`` constants state the queue-health and latest-scan reports for DuckDB over the raw extracts registered
as views under their table names; the tests compare the Spark plan with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, checkpointed, use_utc
from scanmart.functions import (
    json_text,
    subscription_label,
    tenure_days_text,
    tenure_months_text,
    utc_text,
    whole_hours_between,
)
from scanmart.operators.filters import drop_excluded
from scanmart.operators.latest import latest_per_key, nulls_high
from scanmart.operators.ownership import ownership
from scanmart.plans.mart import Mart, deleted_account_rows
from scanmart.sources import Extracts


# --------------------------------------------------------------------------- usage reports
def latest_scan(mart: Mart) -> DataFrame:
    """Latest full scan and scan count per scanned repository ('Scan Details').

    The latest scan has the greatest started_on, a NULL start ranking above every time;
    ties go to the highest scan id. Scans are reduced to one row per repository before the
    join (a grouped max over a struct, pre-aggregated map-side), so a repository holding a
    large share of the history never lands in a single task.
    """
    scans = mart["repository_scan_history"]
    latest = latest_per_key(
        scans,
        ["repository_id"],
        rank=[nulls_high(F.col("started_on")), F.col("started_on"), F.col("id")],
        carry=["status", "current_step", "started_on"],
        count_as="scan_count",
    )
    repos = mart["repository"].select(
        F.col("id").alias("repository_id"),
        F.col("name").alias("repository_name"),
        F.col("uid").alias("repository_uid"),
        json_text("repo_meta", "url").alias("repo_url"),
        F.col("type").alias("repository_type"),
    )
    return (
        repos.join(latest, "repository_id")
        .select(
            "repository_id",
            "repository_name",
            "repository_uid",
            "repo_url",
            "scan_count",
            "status",
            F.when(F.col("status") == "FAIL", F.col("current_step"))
            .otherwise(F.lit(""))
            .alias("current_step"),
            "repository_type",
            F.to_date("started_on").alias("date_of_scan"),
        )
        .orderBy("repository_id")
    )


LATEST_SCAN_SQL = """
WITH ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY repository_id
           ORDER BY started_on DESC NULLS FIRST, id DESC) AS rn,
         count(*) OVER (PARTITION BY repository_id) AS scan_count
  FROM scan_history s)
SELECT r.id AS repository_id, r.name AS repository_name, r.uid AS repository_uid,
       json_extract_string(r.repo_meta, '$.url') AS repo_url, k.scan_count,
       k.status, CASE WHEN k.status = 'FAIL' THEN k.current_step ELSE '' END AS current_step,
       r.type AS repository_type,
       CAST(timezone('UTC', k.started_on) AS DATE) AS date_of_scan
FROM repositories r JOIN ranked k ON k.repository_id = r.id AND k.rn = 1
ORDER BY r.id
"""


def pr_outcomes(mart: Mart) -> DataFrame:
    """PR scan attempts per repository, in total and by outcome ('PR Details').

    An attempt counts for a repository when it points to a PR of that repository and names
    the same repository itself. Attempts are counted per (PR, repository) first, then
    attached to PRs and repositories, so the joins carry counts instead of attempt rows.
    """
    q = mart["review_request_queue"]
    per_pr = q.groupBy("review_request_id", "repository_uid").agg(
        F.count("review_request_id").alias("total"),
        F.count(F.when(F.col("status") == "SUCCESS", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "FAIL", 1)).alias("fail"),
        F.count(F.when(F.col("status") == "NO_FILES", 1)).alias("nofiles"),
    )
    prs = mart["review_request"].select(
        F.col("id").alias("review_request_id"), "repository_uid"
    )
    per_repo = (
        per_pr.join(prs, ["review_request_id", "repository_uid"])
        .groupBy("repository_uid")
        .agg(
            F.sum("total").alias("total_prs_scanned"),
            F.sum("ok").alias("successful"),
            F.sum("fail").alias("failed"),
            F.sum("nofiles").alias("no_files"),
        )
    )
    repos = mart["repository"].select(
        F.col("id").alias("repo_id"),
        F.col("name").alias("repo_name"),
        F.col("uid").alias("repository_uid"),
        json_text("repo_meta", "url").alias("repo_url"),
    )
    joined = repos.join(per_repo, "repository_uid")
    return joined.groupBy(
        "repo_id", "repo_name", F.col("repository_uid").alias("repo_uid"), "repo_url"
    ).agg(
        F.sum("total_prs_scanned").cast("long").alias("total_prs_scanned"),
        F.sum("successful").cast("long").alias("successful"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("no_files").cast("long").alias("no_files"),
    )


def user_activity(mart: Mart, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user and membership: repositories, lines of code, scans, languages, last login,
    package and a subscription label ('User Data Analysis'), after e-mail exclusions.

    Semantics:

    - A repository counts when it has a known language, a scan and a 'loc' license
      metric. Users reach organizations through their integrations; a user with no
      integration gets one row with no organization.
    - Rows are grouped per (tenant, organization slug, role, e-mail, license expiry).
      ``repository_count`` counts distinct (repository, loc value) pairs, so a repository
      with two different loc values counts twice; ``loc`` sums the distinct loc values;
      ``number_of_scan`` counts joined rows: each scan once per language entry and per
      'loc' row of its repository, and once per membership row of the user (integrations,
      repeated memberships, license rows of the organization).
    - ``user_status`` is 'Deleted' when the greatest membership status is 'D'.

    Plan: repository facts are reduced per organization before they meet people (scan and
    language counts per repository, then per-organization totals, a bounded language set
    and the sum of distinct loc values), so no step pairs every member with every
    repository of an organization, and the scan history is only ever aggregated.
    """
    known_langs = mart["repository_language"].join(
        F.broadcast(mart["language"].select(F.col("id").alias("language_id"), F.col("name").alias("lang"))),
        "language_id",
    )
    lang_rows = known_langs.groupBy("repository_id").agg(F.count(F.lit(1)).alias("lang_rows"))
    scan_rows = mart["repository_scan_history"].groupBy("repository_id").agg(
        F.count("id").alias("scan_rows")
    )
    loc_rows = (
        mart["license_metrics"].where(F.col("metric") == "loc")
        .groupBy(F.col("ident").alias("uid"), F.col("value").alias("loc"))
        .agg(F.count(F.lit(1)).alias("loc_rows"))
    )
    # One row per counted (repository, loc value).
    # Feeds three aggregates below, so it is materialised (one row per counted pair).
    repo_values = checkpointed(
        mart["repository"].select(F.col("id").alias("repository_id"), "uid", "organization_id")
        .join(lang_rows, "repository_id")
        .join(scan_rows, "repository_id")
        .join(loc_rows, "uid")
        .withColumn("weight", F.col("scan_rows") * F.col("lang_rows") * F.col("loc_rows"))
    )
    org_totals = repo_values.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("weight").alias("weight"),
        F.sum_distinct(F.col("loc").cast("double")).alias("loc_sum"),
    )
    counted = repo_values.select("repository_id", "organization_id").distinct()
    org_langs = (
        known_langs.join(counted, "repository_id")
        .select("organization_id", "lang").distinct()
        .groupBy("organization_id").agg(F.collect_set("lang").alias("langs"))
    )
    org_values = repo_values.select("organization_id", F.col("loc").cast("double").alias("loc")).distinct()

    # Organizations whose tenant is missing never reach their members' rows.
    orgs = mart["organization"].join(
        mart["tenant"].select("tenant_id", F.col("uid").alias("tenant_uid")), "tenant_id"
    ).select(
        F.col("id").alias("org_id"),
        F.col("slug").alias("organization"),
        F.col("type").alias("org_type"),
        "package_name",
        "license_expiry_date",
        "tenant_uid",
    ).join(org_totals.withColumnRenamed("organization_id", "org_id"), "org_id", "left")
    members = mart["organization_user"].select(
        "organization_id", F.col("user_id").alias("member_user_id"), "role_name",
        F.col("status").alias("member_status"),
    )
    integrations = mart["user_integration"].select(F.col("user_id").alias("iuser"), "last_login_dt")
    users = drop_excluded(mart["user"], "email", cfg.excluded_suffixes, cfg.excluded_emails)
    people = (
        users.join(integrations, users["id"] == integrations["iuser"], "left")
        .join(members, F.col("iuser") == F.col("member_user_id"), "left")
        .join(orgs, F.col("organization_id") == F.col("org_id"), "left")
        .drop("organization_id")
        .withColumnRenamed("org_id", "organization_id")
    )
    keys = ["tenant_uid", "organization", "role_name", "email", "license_expiry_date"]
    # First per group and organization (membership rows of one organization collapse;
    # materialised once because both the group totals and the loc of multi-organization
    # groups read it) ...
    per_org = checkpointed(people.groupBy(*keys, "organization_id").agg(
        F.sum("weight").alias("weight"),
        F.first("pairs").alias("pairs"),
        F.first("loc_sum").alias("loc_sum"),
        F.max("created_dt").alias("signed_up"),
        F.max("org_type").alias("account_type"),
        F.max("last_login_dt").alias("last_login"),
        F.max("member_status").alias("max_status"),
        F.max("package_name").alias("package_name"),
    ).join(org_langs, "organization_id", "left"))
    # ... then per group. A group spans several organizations only when a slug repeats
    # within a tenant; its loc is the sum of the distinct values over those organizations,
    # computed once for each such set of organizations, however many groups have it.
    groups = per_org.groupBy(*keys).agg(
        F.array_sort(F.collect_set("organization_id")).alias("orgs"),
        F.sum("loc_sum").alias("loc_single"),
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("repocount"),
        F.coalesce(F.sum("weight"), F.lit(0)).alias("scancount"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce("langs", F.array().cast("array<string>")))))).alias("langs"),
        F.max("signed_up").alias("signed_up"),
        F.max("account_type").alias("account_type"),
        F.max("last_login").alias("last_login"),
        F.max("max_status").alias("max_status"),
        F.max("package_name").alias("package_name"),
    )
    sets = groups.where(F.size("orgs") > 1).select("orgs").distinct()
    set_loc = (
        sets.select("orgs", F.explode("orgs").alias("organization_id")).join(org_values, "organization_id")
        .select("orgs", "loc").distinct().groupBy("orgs").agg(F.sum("loc").alias("loc_of_set"))
    )
    out = groups.join(set_loc, "orgs", "left").withColumn(
        "loc", F.when(F.size("orgs") > 1, F.col("loc_of_set")).otherwise(F.col("loc_single"))
    )
    user_status = F.when(F.col("max_status") == "D", F.lit("Deleted")).otherwise(F.lit("Active"))
    expiry = F.col("license_expiry_date").cast("timestamp")
    return out.select(
        "tenant_uid",
        "organization",
        "role_name",
        "email",
        F.to_date("signed_up").alias("sign_up_date"),
        F.col("repocount").cast("long").alias("repository_count"),
        "loc",
        F.col("scancount").cast("long").alias("number_of_scan"),
        F.array_join("langs", ",").alias("languages"),
        F.col("account_type").alias("type"),
        F.to_date("last_login").alias("last_login_date"),
        user_status.alias("user_status"),
        "package_name",
        F.to_date("license_expiry_date").alias("license_expiry_date"),
        subscription_label(expiry, user_status, cfg.as_of_ts()).alias("subscription_details"),
    ).orderBy(F.asc_nulls_last("email"))


def churn(mart: Mart, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deleted accounts with reasons and lifetime ('Deleted Account Details')."""
    d = drop_excluded(
        mart["deleted_account_details"], "email", cfg.excluded_suffixes, cfg.excluded_emails
    )
    created, deleted = F.col("account_created_dt"), F.col("account_deleted_dt")
    return d.select(
        "customer_id",
        "user_name",
        "email",
        F.col("churn_info").alias("churn_details"),
        created.alias("account_created_date"),
        deleted.alias("account_deleted_date"),
        tenure_days_text(created, deleted).alias("account_used_period_total_days"),
        tenure_months_text(created, deleted).alias("account_used_period_months"),
    )


# --------------------------------------------------------------------- queue-health reports
def stuck_scans(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Queued full scans, whatever their status, started at least ``stuck_hours`` before
    the run instant ('Full Scan stuck Details'). Sorted by updated_on text, descending,
    NULLs first."""
    cutoff = cfg.shifted(hours=-cfg.stuck_hours)
    queue = extracts["scan_queue"].where(F.col("started_on") <= cutoff)
    own = ownership(extracts)
    return (
        queue.join(own, "repository_id")
        .select(
            "scan_id",
            "repository_uid",
            "repository_name",
            "current_step",
            "status",
            "module_name",
            utc_text("started_on").alias("started_on"),
            utc_text("updated_on").alias("updated_on"),
            "organization_slug",
            "tenant_uid",
            whole_hours_between(queue["started_on"], cfg.as_of_ts()).alias("scan_age"),
        )
        .orderBy(F.desc_nulls_first("updated_on"), "scan_id", "module_name")
    )


def _ts_text_sql(col: str) -> str:
    """DuckDB rendering of a zoned timestamp as UTC text with a '+00' suffix."""
    return (
        f"(rtrim(rtrim(strftime(timezone('UTC', {col}), '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') || '+00')"
    )


STUCK_SCANS_SQL = f"""
SELECT q.scan_id, r.uid AS repository_uid, r.name AS repository_name, q.current_step,
       q.status, q.module_name, {_ts_text_sql('q.started_on')} AS started_on,
       {_ts_text_sql('q.updated_on')} AS updated_on, o.slug AS organization_slug,
       t.uid AS tenant_uid,
       CAST(floor(epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00' - q.started_on) / 3600000000) AS BIGINT) AS scan_age
FROM scan_queue q
JOIN repositories r ON r.id = q.repository_id
JOIN organizations o ON r.organization_id = o.id
JOIN tenants t ON t.id = o.tenant_id
WHERE q.started_on <= TIMESTAMPTZ '2024-01-26 00:00:00+00'
ORDER BY updated_on DESC NULLS FIRST
"""


def stuck_pr_scans(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unfinished PR scan attempts created at least ``stuck_hours`` before the run instant
    ('PR scan stuck Details'). A NULL status is not unfinished; attempts that differ only
    in id collapse into one row."""
    cutoff = cfg.shifted(hours=-cfg.stuck_hours)
    q = extracts["pr_queue"].where(
        F.col("status").isNotNull()
        & ~F.col("status").isin(list(cfg.terminal_pr_statuses))
        & (F.col("created_on") <= cutoff)
    )
    own = ownership(extracts)
    return (
        q.join(own, "repository_uid")
        .select(
            "review_request_id",
            "status",
            "session_id",
            "repository_uid",
            "repository_name",
            "organization_slug",
            "tenant_uid",
            utc_text("created_on").alias("created_on"),
            utc_text("updated_on").alias("updated_on"),
            whole_hours_between(q["created_on"], cfg.as_of_ts()).alias("scan_age"),
        )
        .distinct()
        .orderBy(F.desc_nulls_first("updated_on"), "review_request_id", "session_id")
    )


STUCK_PR_SCANS_SQL = f"""
SELECT DISTINCT q.review_request_id, q.status, q.session_id, r.uid AS repository_uid,
       r.name AS repository_name, o.slug AS organization_slug, t.uid AS tenant_uid,
       {_ts_text_sql('q.created_on')} AS created_on, {_ts_text_sql('q.updated_on')} AS updated_on,
       CAST(floor(epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00' - q.created_on) / 3600000000) AS BIGINT) AS scan_age
FROM pr_queue q
JOIN repositories r ON r.uid = q.repository_uid
JOIN organizations o ON r.organization_id = o.id
JOIN tenants t ON t.id = o.tenant_id
WHERE q.status NOT IN ('ABORT', 'FAIL', 'NO_FILES', 'SUCCESS')
  AND q.created_on <= TIMESTAMPTZ '2024-01-26 00:00:00+00'
ORDER BY updated_on DESC NULLS FIRST
"""


def _this_week(cfg: RunConfig):
    """Inclusive bounds: 00:00 UTC of the Sunday on or before as_of's date, and as_of - 1 day."""
    lo = F.lit(cfg.week_start.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    return lo, cfg.shifted(days=-1)


def failed_scans(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failed full scans started this Sunday-based week, up to 24 hours before the run
    instant ('Fullscanfailed(currentweek)'). Sorted by ended_on text, descending, NULLs
    first."""
    lo, hi = _this_week(cfg)
    scans = extracts["scan_history"].where(
        (F.col("status") == "FAIL") & F.col("started_on").between(lo, hi)
    )
    own = ownership(extracts)
    return (
        scans.join(own, "repository_id")
        .select(
            "tenant_uid",
            F.col("organization_slug").alias("organization"),
            "scan_id",
            "repository_uid",
            "repository_id",
            "repository_name",
            F.col("current_step").alias("reason"),
            "status",
            utc_text("started_on").alias("started_on"),
            utc_text("ended_on").alias("ended_on"),
        )
        .orderBy(F.desc_nulls_first("ended_on"), "scan_id", "started_on")
    )


FAILED_SCANS_SQL = f"""
SELECT t.uid AS tenant_uid, o.slug AS organization, s.scan_id, r.uid AS repository_uid,
       s.repository_id, r.name AS repository_name, s.current_step AS reason, s.status,
       {_ts_text_sql('s.started_on')} AS started_on, {_ts_text_sql('s.ended_on')} AS ended_on
FROM scan_history s
JOIN repositories r ON r.id = s.repository_id
JOIN organizations o ON r.organization_id = o.id
JOIN tenants t ON t.id = o.tenant_id
WHERE s.status = 'FAIL'
  AND s.started_on BETWEEN TIMESTAMPTZ '2024-01-21 00:00:00+00' AND TIMESTAMPTZ '2024-01-25 12:00:00+00'
ORDER BY ended_on DESC NULLS FIRST
"""


def failed_pr_scans(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failed PR scan attempts created this Sunday-based week, up to 24 hours before the
    run instant, with the failure message ('PRscanfailed(currentweek)')."""
    lo, hi = _this_week(cfg)
    q = extracts["pr_queue"].where(
        (F.col("status") == "FAIL") & F.col("created_on").between(lo, hi)
    )
    own = ownership(extracts)
    return (
        q.join(own, "repository_uid")
        .select(
            "tenant_uid",
            F.col("organization_slug").alias("organization"),
            "repository_uid",
            "repository_name",
            "review_request_id",
            "session_id",
            "source_commit_id",
            "destination_commit_id",
            "status",
            json_text("meta", "message").alias("reason"),
            utc_text("created_on").alias("created_on"),
            utc_text("updated_on").alias("updated_on"),
        )
        .orderBy(F.desc_nulls_first("updated_on"), "session_id", "created_on")
    )


FAILED_PR_SCANS_SQL = f"""
SELECT t.uid AS tenant_uid, o.slug AS organization, q.repository_uid, r.name AS repository_name,
       q.review_request_id, q.session_id, q.source_commit_id, q.destination_commit_id, q.status,
       json_extract_string(q.meta, '$.message') AS reason,
       {_ts_text_sql('q.created_on')} AS created_on, {_ts_text_sql('q.updated_on')} AS updated_on
FROM pr_queue q
JOIN repositories r ON r.uid = q.repository_uid
JOIN organizations o ON r.organization_id = o.id
JOIN tenants t ON t.id = o.tenant_id
WHERE q.status = 'FAIL'
  AND q.created_on BETWEEN TIMESTAMPTZ '2024-01-21 00:00:00+00' AND TIMESTAMPTZ '2024-01-25 12:00:00+00'
ORDER BY updated_on DESC NULLS FIRST
"""

# ------------------------------------------------------------------------------ runners
def run_report_latest_scan(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return latest_scan(Mart.built_from(Extracts(spark, source_dir), cfg))


def run_report_pr_outcomes(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return pr_outcomes(Mart.built_from(Extracts(spark, source_dir), cfg))


def run_report_user_activity(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return user_activity(Mart.built_from(Extracts(spark, source_dir), cfg), cfg)


def run_report_churn(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    # The report shows no row numbers, so the rows are taken before they are numbered.
    rows = deleted_account_rows(Extracts(spark, source_dir)["event_log"])
    return churn(Mart(lambda name: rows), cfg)


def run_report_stuck_scans(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return stuck_scans(Extracts(spark, source_dir), cfg)


def run_report_stuck_pr_scans(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return stuck_pr_scans(Extracts(spark, source_dir), cfg)


def run_report_failed_scans(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return failed_scans(Extracts(spark, source_dir), cfg)


def run_report_failed_pr_scans(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    use_utc(spark)
    return failed_pr_scans(Extracts(spark, source_dir), cfg)

"""The building blocks of the reports, each exercised on its own over the raw extracts.

Every function here is one operator of the reports (a projection, filter, join,
aggregate, window, sort, scalar function or sink) applied to the table where the reports
use it, so that each can be run, timed and checked in isolation. The reports themselves
compose the same library pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, new_work_dir, use_utc
from scanmart.functions import (
    calendar_age,
    json_text,
    rounded_eloc,
    subscription_label,
    tenure_days_text,
    tenure_months_text,
    utc_text,
    week_start_sunday,
    whole_hours_between,
)
from scanmart.operators.filters import drop_excluded
from scanmart.operators.latest import latest_per_key, nulls_high
from scanmart.operators.ownership import ownership
from scanmart.operators.sequence import previous_and_position
from scanmart.plans.mart import deleted_account_rows, load_repository_scan_history, tenant_licenses
from scanmart.sinks import SnapshotStore
from scanmart.sources import Extracts

CFG = DEFAULT_CONFIG


def _x(spark: SparkSession, source_dir: str) -> Extracts:
    use_utc(spark)
    return Extracts(spark, source_dir)


def _failed():
    return F.col("status") == "FAIL"


# ----------------------------------------------------------------------- sinks (S4-S7)
def run_sink_bulk_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the scan history's odd ids to a published table that holds the even ones."""
    df = load_repository_scan_history(_x(spark, source_dir))
    store = SnapshotStore(spark, new_work_dir(spark, "bulk_insert"))
    table = "repository_scan_history"
    for run_id, kind, rows in (("first", "full", df.where("id % 2 = 0")), ("second", "append", df.where("id % 2 != 0"))):
        path, count = store.write(table, rows, run_id)
        store.publish([(table, run_id, path, count)], CFG.as_of_text, kind=kind)
    return store.read(table)


def run_normalize_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric values with NaN turned into NULL."""
    m = _x(spark, source_dir)["metering"]
    return m.select("id", F.nanvl("value", F.lit(None).cast("float")).alias("value"))


NORMALIZE_NULLS_SQL = "SELECT id, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM metering"


# --------------------------------------------------------------- projections and filters
def run_project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repository columns under the report's headers, with the URL from its JSON."""
    r = _x(spark, source_dir)["repositories"]
    return r.select(
        F.col("id").alias("Repository id"), F.col("name").alias("Repository Name"),
        F.col("uid").alias("Repository UID"), json_text("repo_meta", "url").alias("Repo URL"),
    )


PROJECT_RENAME_SQL = """
SELECT id AS "Repository id", name AS "Repository Name", uid AS "Repository UID",
       json_extract_string(repo_meta, '$.url') AS "Repo URL" FROM repositories
"""


def run_filter_equals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan rows whose status is exactly 'FAIL'."""
    return _x(spark, source_dir)["scan_history"].where(_failed())


FILTER_EQUALS_SQL = "SELECT * FROM scan_history WHERE status = 'FAIL'"


def run_filter_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """PR attempts whose status is not terminal; NULL statuses are dropped too."""
    q = _x(spark, source_dir)["pr_queue"]
    return q.where(~F.col("status").isin(list(CFG.terminal_pr_statuses)))


FILTER_NOT_IN_SQL = "SELECT * FROM pr_queue WHERE status NOT IN ('ABORT', 'FAIL', 'NO_FILES', 'SUCCESS')"


def run_filter_excluded_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users left after the e-mail exclusions (NULL e-mails dropped)."""
    u = _x(spark, source_dir)["users"].select("id", "email")
    return drop_excluded(u, "email", CFG.excluded_suffixes, CFG.excluded_emails)


FILTER_EXCLUDED_ACCOUNTS_SQL = (
    "SELECT id, email FROM users WHERE email IS NOT NULL AND NOT lower(email) LIKE '%staff.example'"
)


def run_filter_age_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queue rows at least 12 whole hours old at the run instant."""
    q = _x(spark, source_dir)["scan_queue"]
    return q.where(F.col("started_on") <= CFG.shifted(hours=-CFG.stuck_hours))


FILTER_AGE_THRESHOLD_SQL = "SELECT * FROM scan_queue WHERE started_on <= TIMESTAMPTZ '2024-01-26 00:00:00+00'"


def run_filter_week_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scans started from this week's Sunday 00:00 to 24 hours before the run instant."""
    s = _x(spark, source_dir)["scan_history"]
    lo = F.lit(CFG.week_start.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")
    return s.where(F.col("started_on").between(lo, CFG.shifted(days=-1)))


FILTER_WEEK_TO_DATE_SQL = """
SELECT * FROM scan_history
WHERE started_on BETWEEN TIMESTAMPTZ '2024-01-21 00:00:00+00' AND TIMESTAMPTZ '2024-01-25 12:00:00+00'
"""


def run_project_case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """The failing step of failed scans, '' otherwise (first matching branch wins)."""
    s = _x(spark, source_dir)["scan_history"]
    return s.select("id", F.when(_failed(), F.col("current_step")).otherwise(F.lit("")).alias("last_step"))


PROJECT_CASE_WHEN_SQL = "SELECT id, CASE WHEN status = 'FAIL' THEN current_step ELSE '' END AS last_step FROM scan_history"


# ------------------------------------------------------------------------------ joins
def run_join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scans with their repository (inner join on repository id)."""
    x = _x(spark, source_dir)
    r = x["repositories"].select(F.col("id").alias("repository_id"), F.col("name").alias("repository_name"))
    return x["scan_history"].select("id", "repository_id").join(r, "repository_id")


JOIN_INNER_SQL = """
SELECT s.repository_id, s.id, r.name AS repository_name
FROM scan_history s JOIN repositories r ON r.id = s.repository_id
"""


def run_join_ownership_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repository with its organization and tenant (orphans vanish)."""
    return ownership(_x(spark, source_dir)).select(
        "repository_id", "repository_uid", "organization_id", "organization_slug", "tenant_id", "tenant_uid"
    )


JOIN_OWNERSHIP_CHAIN_SQL = """
SELECT r.id AS repository_id, r.uid AS repository_uid, o.id AS organization_id,
       o.slug AS organization_slug, t.id AS tenant_id, t.uid AS tenant_uid
FROM repositories r JOIN organizations o ON o.id = r.organization_id JOIN tenants t ON t.id = o.tenant_id
"""


def run_join_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """PR attempts matched to their PR on both request id and repository uid."""
    x = _x(spark, source_dir)
    prs = x["review_requests"].select(F.col("id").alias("review_request_id"), "repository_uid", "listened_on")
    return x["pr_queue"].select("id", "review_request_id", "repository_uid", "status").join(
        prs, ["review_request_id", "repository_uid"]
    )


JOIN_COMPOSITE_KEY_SQL = """
SELECT q.review_request_id, q.repository_uid, q.id, q.status, p.listened_on
FROM pr_queue q JOIN review_requests p ON p.id = q.review_request_id AND p.repository_uid = q.repository_uid
"""


def run_join_right_outer_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user kept, with integrations and memberships where they exist (the
    right-join chain of the user report, written as left joins from users)."""
    x = _x(spark, source_dir)
    integrations = x["users"].select(F.col("id").alias("user_id"), F.explode("integrations.id").alias("integration_id"))
    members = x["organizations"].select(F.col("id").alias("organization_id"), F.explode("members.user_id").alias("user_id"))
    users = x["users"].select(F.col("id").alias("user_id"), "email")
    return users.join(integrations, "user_id", "left").join(members, "user_id", "left")


JOIN_RIGHT_OUTER_CHAIN_SQL = """
WITH i AS (SELECT id AS user_id, unnest(integrations).id AS integration_id FROM users),
m AS (SELECT id AS organization_id, unnest(members).user_id AS user_id FROM organizations)
SELECT u.id AS user_id, u.email, i.integration_id, m.organization_id
FROM m RIGHT JOIN (i RIGHT JOIN users u ON i.user_id = u.id) ON m.user_id = u.id
"""


def run_join_outer_residual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every metric row, with its repository only when the metric is 'loc' (a literal
    test in the join condition null-extends instead of dropping)."""
    x = _x(spark, source_dir)
    r = x["repositories"].select(F.col("uid").alias("ruid"), F.col("id").alias("repository_id"))
    m = x["metering"].select("id", "metric", "ident")
    return m.join(r, (m["ident"] == r["ruid"]) & (m["metric"] == "loc"), "left").select(
        "id", "metric", "ident", "repository_id"
    )


JOIN_OUTER_RESIDUAL_SQL = """
SELECT m.id, m.metric, m.ident, r.id AS repository_id
FROM repositories r RIGHT JOIN metering m ON r.uid = m.ident AND m.metric = 'loc'
"""


# ------------------------------------------------------------------------- aggregates
def run_agg_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (organization, package, license dates) rows as the organization load
    projects them."""
    x = _x(spark, source_dir)
    licenses = tenant_licenses(x).select(
        "tenant_id", "package_id", F.to_date("created_dt").alias("created"), F.to_date("expiry_dt").alias("expiry")
    ).distinct()
    orgs = x["organizations"].select(F.col("id").alias("organization_id"), "tenant_id")
    return orgs.join(licenses, "tenant_id").select("organization_id", "package_id", "created", "expiry")


AGG_DISTINCT_ROWS_SQL = """
SELECT DISTINCT o.id AS organization_id, package_id, CAST(timezone('UTC', l.created_dt) AS DATE) AS created,
       CAST(timezone('UTC', expiry_dt) AS DATE) AS expiry
FROM (SELECT id AS tenant, unnest(licenses, recursive := true) FROM tenants) l
JOIN organizations o ON o.tenant_id = l.tenant
"""


def run_agg_group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan rows with a non-null id per repository and status."""
    s = _x(spark, source_dir)["scan_history"]
    return s.groupBy("repository_id", "status").agg(F.count("id").alias("scans"))


AGG_GROUP_COUNT_SQL = "SELECT repository_id, status, count(id) AS scans FROM scan_history GROUP BY 1, 2"


def run_agg_filtered_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts per repository uid by outcome, in one pass (0 for an absent outcome)."""
    q = _x(spark, source_dir)["pr_queue"]
    return q.groupBy("repository_uid").agg(
        F.count("review_request_id").alias("total"),
        *[F.count(F.when(F.col("status") == s, F.col("review_request_id"))).alias(s.lower())
          for s in ("SUCCESS", "FAIL", "NO_FILES")],
    )


AGG_FILTERED_COUNT_SQL = """
SELECT repository_uid, count(review_request_id) AS total,
       count(review_request_id) FILTER (WHERE status = 'SUCCESS') AS success,
       count(review_request_id) FILTER (WHERE status = 'FAIL') AS fail,
       count(review_request_id) FILTER (WHERE status = 'NO_FILES') AS no_files
FROM pr_queue GROUP BY 1
"""


def run_agg_count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct repositories scanned per status (exact)."""
    s = _x(spark, source_dir)["scan_history"]
    return s.groupBy("status").agg(F.count_distinct("repository_id").alias("repositories"))


AGG_COUNT_DISTINCT_SQL = "SELECT status, count(DISTINCT repository_id) AS repositories FROM scan_history GROUP BY 1"


def run_agg_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest start and greatest step text per repository (binary string order)."""
    s = _x(spark, source_dir)["scan_history"]
    return s.groupBy("repository_id").agg(F.max("started_on").alias("last_start"), F.max("current_step").alias("max_step"))


AGG_MAX_SQL = """
SELECT repository_id, max(started_on) AS last_start, max(current_step COLLATE "C") AS max_step
FROM scan_history GROUP BY 1
"""


def run_agg_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metered value per tenant uid and metric (NULL when every input is NULL; NaN
    propagates as in floating-point sums)."""
    m = _x(spark, source_dir)["metering"]
    return m.groupBy("tenant_uid", "metric").agg(F.sum("value").alias("total"))


def run_agg_collect_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct language ids per repository."""
    r = _x(spark, source_dir)["repositories"].select("id", F.explode("languages.language_id").alias("lang"))
    return r.groupBy("id").agg(F.array_sort(F.collect_set("lang")).alias("languages"))


def run_agg_status_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """'Deleted' when a user's greatest membership status is 'D', else 'Active'."""
    m = _x(spark, source_dir)["organizations"].select(F.explode("members").alias("m")).select("m.user_id", "m.status")
    return m.groupBy("user_id").agg(
        F.when(F.max("status") == "D", F.lit("Deleted")).otherwise(F.lit("Active")).alias("user_status")
    )


AGG_STATUS_LABEL_SQL = """
SELECT m.user_id, CASE WHEN max(m.status COLLATE "C") = 'D' THEN 'Deleted' ELSE 'Active' END AS user_status
FROM (SELECT unnest(members, recursive := true) FROM organizations) m GROUP BY 1
"""


def run_agg_two_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scans per (repository, status), re-aggregated per repository: statuses seen and
    total scans."""
    s = _x(spark, source_dir)["scan_history"]
    fine = s.groupBy("repository_id", "status").agg(F.count(F.lit(1)).alias("scans"))
    return fine.groupBy("repository_id").agg(
        F.count("status").alias("statuses"), F.sum("scans").alias("scans")
    )


AGG_TWO_LEVEL_SQL = """
SELECT repository_id, count(status) AS statuses, CAST(sum(scans) AS BIGINT) AS scans
FROM (SELECT repository_id, status, count(*) AS scans FROM scan_history GROUP BY 1, 2) GROUP BY 1
"""


# ---------------------------------------------------------------- windows and sorting
def run_window_row_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each repository's scans ranked newest first (rn 1 = latest start; NULL starts
    rank first; ties by highest id).

    Computed without a per-repository window: positions of dated scans come from the
    hour-bucketed sequence operator, NULL starts are positioned by id in id-range buckets,
    and the two are combined with per-repository counts.
    """
    s = _x(spark, source_dir)["scan_history"].select("id", "repository_id", "started_on")
    dated = s.where(F.col("started_on").isNotNull())
    undated = s.where(F.col("started_on").isNull())
    nulls = undated.groupBy("repository_id").agg(F.count(F.lit(1)).alias("_nulls"))
    totals = dated.groupBy("repository_id").agg(F.count(F.lit(1)).alias("_dated"))
    # Ascending positions; the descending rank counts back from the end.
    seq = previous_and_position(dated, "repository_id", "started_on", ["id"]).join(
        totals, "repository_id"
    ).join(nulls, "repository_id", "left")
    ranked_dated = seq.select(
        "id", "repository_id", "started_on",
        (F.coalesce(F.col("_nulls"), F.lit(0)) + F.col("_dated") - F.col("_pos") + 1).alias("rn"),
    )
    by_id = previous_and_position(
        undated, "repository_id", "id", [], bucket=F.floor(F.col("id") / 1_000_000)
    ).join(nulls, "repository_id")
    ranked_undated = by_id.select(
        "id", "repository_id", "started_on", (F.col("_nulls") - F.col("_pos") + 1).alias("rn")
    )
    return ranked_dated.unionByName(ranked_undated)


WINDOW_ROW_NUMBER_SQL = """
SELECT id, repository_id, started_on,
       row_number() OVER (PARTITION BY repository_id ORDER BY started_on DESC NULLS FIRST, id DESC) AS rn
FROM scan_history
"""


def run_window_partition_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scan row with its repository's scan count (a grouped count joined back, so a
    busy repository is counted map-side rather than buffered in one window)."""
    s = _x(spark, source_dir)["scan_history"].select("id", "repository_id")
    counts = s.groupBy("repository_id").agg(F.count("id").alias("scan_count"))
    return s.join(counts, "repository_id")


WINDOW_PARTITION_COUNT_SQL = """
SELECT repository_id, id, count(id) OVER (PARTITION BY repository_id) AS scan_count FROM scan_history
"""


def run_sort_ascending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repositories sorted by id (range-partitioned global sort)."""
    return _x(spark, source_dir)["repositories"].select("id", "name").orderBy(F.asc_nulls_last("id"))


SORT_ASCENDING_SQL = "SELECT id, name FROM repositories ORDER BY id"


def run_sort_text_descending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queue rows sorted by their update time rendered as text, descending, NULLs first."""
    q = _x(spark, source_dir)["scan_queue"].select("scan_id", utc_text("updated_on").alias("updated_on"))
    return q.orderBy(F.desc_nulls_first("updated_on"), "scan_id")


def run_top1_per_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest scan per repository (NULL start first, then highest id)."""
    s = _x(spark, source_dir)["scan_history"]
    return latest_per_key(
        s, ["repository_id"], [nulls_high(F.col("started_on")), F.col("started_on"), F.col("id")],
        ["id", "status", "started_on"],
    )


TOP1_PER_GROUP_SQL = """
SELECT repository_id, id, status, started_on FROM (
  SELECT *, row_number() OVER (PARTITION BY repository_id ORDER BY started_on DESC NULLS FIRST, id DESC) AS rn
  FROM scan_history) WHERE rn = 1
"""


# ------------------------------------------------------------------- scalar functions
def run_json_field_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure message text of every PR attempt."""
    q = _x(spark, source_dir)["pr_queue"]
    return q.select("id", json_text("meta", "message").alias("message"))


JSON_FIELD_TEXT_SQL = "SELECT id, json_extract_string(meta, '$.message') AS message FROM pr_queue"


def run_json_nested_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fields of every ACCOUNT_DELETED payload (reasons as compact JSON text)."""
    rows = deleted_account_rows(_x(spark, source_dir)["event_log"])
    return rows.select("event_id", "user_name", "customer_id", "email", "churn_info", "account_created_dt")


def run_json_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded eloc of every usage snapshot."""
    u = _x(spark, source_dir)["usage_snapshots"]
    return u.select("id", rounded_eloc("data").alias("loc"))


JSON_NUMBER_SQL = """
SELECT id, CAST(round(CAST(json_extract_string(data, '$.eloc') AS DECIMAL(38, 10)), 0) AS BIGINT) AS loc
FROM usage_snapshots
"""


def run_json_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repository metadata as text (stored text passes through unchanged)."""
    return _x(spark, source_dir)["repositories"].select("id", "repo_meta")


def run_string_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn reasons with every '[' and ']' removed."""
    rows = deleted_account_rows(_x(spark, source_dir)["event_log"])
    return rows.select("event_id", "churn_info")


def run_string_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """'{n} scans' per repository; NULL input gives NULL."""
    s = _x(spark, source_dir)["scan_history"]
    counts = s.groupBy("repository_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("repository_id", F.concat(F.col("n").cast("string"), F.lit(" scans")).alias("label"))


def run_array_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language ids of every repository joined with commas (NULLs skipped)."""
    r = _x(spark, source_dir)["repositories"]
    return r.select("id", F.array_join(F.col("languages.language_id").cast("array<string>"), ",").alias("langs"))


def run_text_to_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn reasons split on commas into an array; empty text gives an empty array."""
    rows = deleted_account_rows(_x(spark, source_dir)["event_log"])
    info = F.col("churn_info")
    return rows.select("event_id", F.when(info == "", F.array().cast("array<string>")).otherwise(F.split(info, ",")).alias("reasons"))


def run_array_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct language ids of every repository (no explode)."""
    r = _x(spark, source_dir)["repositories"]
    return r.select("id", F.array_sort(F.array_distinct("languages.language_id")).alias("langs"))


def run_run_clock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run instant, its date and bundle date, on every tenant row."""
    t = _x(spark, source_dir)["tenants"]
    return t.select("id", CFG.as_of_ts().alias("as_of"), F.to_date(CFG.as_of_ts()).alias("today"),
                    F.lit(CFG.bundle_date).alias("bundle_date"))


def run_cast_temporal(spark: SparkSession, source_dir: str) -> DataFrame:
    """UTC date of every scan start and its UTC wall-clock time."""
    s = _x(spark, source_dir)["scan_history"]
    return s.select("id", F.to_date("started_on").alias("day"), F.col("started_on").cast("timestamp_ntz").alias("wall"))


CAST_TEMPORAL_SQL = """
SELECT id, CAST(timezone('UTC', started_on) AS DATE) AS day, timezone('UTC', started_on) AS wall FROM scan_history
"""


def run_timestamp_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queue start times as UTC text with '+00'."""
    q = _x(spark, source_dir)["scan_queue"]
    return q.select("scan_id", utc_text("started_on").alias("started_on"))


def run_elapsed_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole hours from each queue row's start to the run instant."""
    q = _x(spark, source_dir)["scan_queue"]
    return q.select("scan_id", "module_name", whole_hours_between("started_on", CFG.as_of_ts()).alias("age"))


ELAPSED_HOURS_SQL = """
SELECT scan_id, module_name,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00') - epoch_us(started_on)) / 3600000000) AS BIGINT) AS age
FROM scan_queue
"""


def run_interval_days_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days and hours left until each license expires (negative when past)."""
    t = _x(spark, source_dir)["tenants"].select("id", F.explode("licenses.expiry_dt").alias("expiry"))
    h = F.timestamp_diff("HOUR", CFG.as_of_ts(), F.col("expiry"))
    days = (h / 24).cast("long")
    return t.select("id", "expiry", days.alias("days"), (h - days * 24).alias("hours"))


def run_week_start_sunday(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Sunday starting the week of every scan start."""
    s = _x(spark, source_dir)["scan_history"]
    return s.select("id", week_start_sunday(F.to_date("started_on")).alias("week_start"))


def run_minus_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every PR attempt's creation time minus one day."""
    q = _x(spark, source_dir)["pr_queue"]
    return q.select("id", (F.col("created_on") - F.expr("INTERVAL 1 DAY")).alias("day_before"))


def run_days_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from account creation to deletion of every churned account."""
    rows = deleted_account_rows(_x(spark, source_dir)["event_log"])
    return rows.select("event_id", F.datediff("account_deleted_dt", "account_created_dt").alias("days"))


def run_calendar_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years, months and days from account creation to deletion."""
    rows = deleted_account_rows(_x(spark, source_dir)["event_log"])
    y, m, d = calendar_age("account_created_dt", "account_deleted_dt")
    return rows.select("event_id", y.alias("years"), m.alias("months"), d.alias("days"))


def run_subscription_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """License state of every license expiry for an active member."""
    t = _x(spark, source_dir)["tenants"].select("id", F.explode("licenses.expiry_dt").alias("expiry"))
    expiry = F.to_timestamp(F.to_date("expiry"))
    return t.select("id", "expiry", subscription_label(expiry, F.lit("Active"), CFG.as_of_ts()).alias("label"))


def run_tenure_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account lifetime in days and as months and days for every churned account."""
    rows = deleted_account_rows(_x(spark, source_dir)["event_log"])
    c, d = F.col("account_created_dt"), F.col("account_deleted_dt")
    return rows.select("event_id", tenure_days_text(c, d).alias("days"), tenure_months_text(c, d).alias("months"))

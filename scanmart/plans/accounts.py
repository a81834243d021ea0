"""User and account analytics: login recency, churn, sign-up cohorts, shared e-mails,
exclusion counts, organization membership and account clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanmart.config import DEFAULT_CONFIG, RunConfig, use_utc
from scanmart.operators.filters import exclusion_rule
from scanmart.operators.graph import connected_components
from scanmart.plans.mart import DELETED_EVENT, deleted_account_rows, deletion_payload
from scanmart.sources import Extracts


def normalized_email(c: Column) -> Column:
    """E-mail with surrounding white space removed and lower-cased (Unicode-aware)."""
    return F.lower(F.regexp_replace(c, "^\\s+|\\s+$", ""))


def deletion_events(extracts: Extracts) -> DataFrame:
    """ACCOUNT_DELETED events as churn rows, stored repeats counted once."""
    return deleted_account_rows(extracts["event_log"].distinct())


def user_login_recency(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Users per bucket of whole days since their last login at or before the run
    instant ('never', '0-7', '8-30', '31-90', '91+')."""
    as_of = cfg.as_of_ts()
    logins = extracts["users"].select("id", F.explode_outer("integrations.last_login_dt").alias("t"))
    last = logins.groupBy("id").agg(F.max(F.when(F.col("t") <= as_of, F.col("t"))).alias("last"))
    days = F.timestamp_diff("DAY", F.col("last"), as_of)
    bucket = (
        F.when(F.col("last").isNull(), "never")
        .when(days <= 7, "0-7")
        .when(days <= 30, "8-30")
        .when(days <= 90, "31-90")
        .otherwise("91+")
    )
    return last.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("users"))


USER_LOGIN_RECENCY_SQL = """
WITH l AS (SELECT u.id, max(i.last_login_dt) FILTER (WHERE i.last_login_dt <= TIMESTAMPTZ '2024-01-26 12:00:00+00') AS last
           FROM users u LEFT JOIN (SELECT id AS uid, unnest(integrations, recursive := true) FROM users) i ON i.uid = u.id
           GROUP BY u.id),
d AS (SELECT id, last, floor((epoch_us(TIMESTAMPTZ '2024-01-26 12:00:00+00') - epoch_us(last)) / 86400000000) AS days FROM l)
SELECT CASE WHEN last IS NULL THEN 'never' WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30'
            WHEN days <= 90 THEN '31-90' ELSE '91+' END AS bucket, count(*) AS users
FROM d GROUP BY 1
"""


def churn_by_month(extracts: Extracts) -> DataFrame:
    """Deletions per UTC month, how many gave a reason, and the lower median lifetime in
    days. The median is exact: lifetimes are counted per (month, days) value and the
    median value is found from cumulative counts, so no month's lifetimes are gathered
    into one list."""
    d = deletion_events(extracts).withColumn(
        "month", F.trunc("account_deleted_dt", "month")
    ).withColumn("lifetime", F.datediff("account_deleted_dt", "account_created_dt"))
    per_month = d.groupBy("month").agg(
        F.count(F.lit(1)).alias("deletions"),
        F.count(F.when(F.col("churn_info").isNotNull() & (F.col("churn_info") != ""), 1)).alias("with_reason"),
        F.count("lifetime").alias("_known"),
    )
    values = d.where(F.col("lifetime").isNotNull()).groupBy("month", "lifetime").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("month").orderBy("lifetime").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.withColumn("_cum", F.sum("_n").over(w)).join(
        per_month.select("month", "_known"), "month"
    )
    median = cum.where(F.col("_cum") >= F.ceil(F.col("_known") / 2)).groupBy("month").agg(
        F.min("lifetime").alias("median_lifetime_days")
    )
    return per_month.join(median, "month", "left").select(
        "month", "deletions", "with_reason", F.col("median_lifetime_days").cast("int")
    )


CHURN_BY_MONTH_SQL = """
WITH e AS (SELECT DISTINCT * FROM event_log WHERE event_type = 'ACCOUNT_DELETED'),
d AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', created_dt) AS DATE)) AS DATE) AS month,
             CAST(timezone('UTC', created_dt) AS DATE)
               - CAST(substr(json_extract_string(metadata, '$.old_value.created_dt'), 1, 10) AS DATE) AS lifetime,
             replace(replace(CAST(json_extract(metadata, '$.old_value.reasons') AS VARCHAR), '[', ''), ']', '') AS info
      FROM e)
SELECT month, count(*) AS deletions,
       count(*) FILTER (WHERE info IS NOT NULL AND info <> '' AND info <> 'null') AS with_reason,
       CAST(quantile_disc(lifetime, 0.5) AS INTEGER) AS median_lifetime_days
FROM d GROUP BY 1
"""


def churn_reason_counts(extracts: Extracts) -> DataFrame:
    """Events per UTC quarter and churn reason (each distinct reason once per event)."""
    e = extracts["event_log"].where(F.col("event_type") == DELETED_EVENT).distinct()
    reasons = deletion_payload("old_value struct<reasons: array<string>>").getField(
        "old_value"
    ).getField("reasons")
    r = e.select(
        F.trunc(F.to_date("created_dt"), "quarter").alias("quarter"),
        F.explode(F.array_distinct(reasons)).alias("reason"),
    )
    return r.groupBy("quarter", "reason").agg(F.count(F.lit(1)).alias("events"))


CHURN_REASON_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM event_log WHERE event_type = 'ACCOUNT_DELETED'),
r AS (SELECT CAST(date_trunc('quarter', CAST(timezone('UTC', created_dt) AS DATE)) AS DATE) AS quarter,
             id, unnest(list_distinct(CAST(json_extract(metadata, '$.old_value.reasons') AS VARCHAR[]))) AS reason
      FROM e)
SELECT quarter, reason, count(*) AS events FROM r GROUP BY 1, 2
"""


def signup_cohort_churn(extracts: Extracts) -> DataFrame:
    """Users per monthly sign-up cohort and how many were later deleted (matched by
    normalized e-mail against deletion events)."""
    gone = deletion_events(extracts).select(normalized_email(F.col("email")).alias("norm")).where(
        F.col("norm").isNotNull()
    ).distinct()
    users = extracts["users"].select(
        "id", F.trunc(F.to_date("created_dt"), "month").alias("cohort"), normalized_email(F.col("email")).alias("norm")
    )
    marked = users.join(gone.withColumn("deleted", F.lit(1)), "norm", "left")
    out = marked.groupBy("cohort").agg(
        F.count_distinct("id").alias("users"),
        F.count_distinct(F.when(F.col("deleted") == 1, F.col("id"))).alias("deleted"),
    )
    return out.select("cohort", "users", "deleted", (F.col("deleted") / F.col("users")).alias("deleted_share"))


SIGNUP_COHORT_CHURN_SQL = """
WITH g AS (SELECT DISTINCT lower(trim(json_extract_string(metadata, '$.old_value.email'), ' \t\n\r')) AS norm
           FROM event_log WHERE event_type = 'ACCOUNT_DELETED'),
u AS (SELECT id, CAST(date_trunc('month', CAST(timezone('UTC', created_dt) AS DATE)) AS DATE) AS cohort,
             lower(trim(email, ' \t\n\r')) AS norm FROM users)
SELECT cohort, count(DISTINCT id) AS users,
       count(DISTINCT id) FILTER (WHERE u.norm IN (SELECT norm FROM g WHERE norm IS NOT NULL)) AS deleted,
       count(DISTINCT id) FILTER (WHERE u.norm IN (SELECT norm FROM g WHERE norm IS NOT NULL)) / count(DISTINCT id) AS deleted_share
FROM u GROUP BY 1
"""


def shared_emails(extracts: Extracts) -> DataFrame:
    """Normalized e-mail addresses held by two or more users."""
    u = extracts["users"].select("id", normalized_email(F.col("email")).alias("email")).where(
        F.col("email").isNotNull()
    )
    return u.groupBy("email").agg(
        F.count_distinct("id").alias("users"), F.min("id").alias("first_user")
    ).where(F.col("users") >= 2)


SHARED_EMAILS_SQL = """
SELECT lower(trim(email, ' \t\n\r')) AS email, count(DISTINCT id) AS users, min(id) AS first_user
FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def excluded_account_counts(extracts: Extracts, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows removed by the e-mail exclusions, per source ('users', 'deleted_accounts') and
    first matching rule ('null', 'suffix', 'address')."""
    users = extracts["users"].select(F.lit("users").alias("source"), "email")
    deleted = deleted_account_rows(extracts["event_log"]).select(
        F.lit("deleted_accounts").alias("source"), "email"
    )
    rows = users.unionByName(deleted).select(
        "source", exclusion_rule(F.col("email"), cfg.excluded_suffixes, cfg.excluded_emails).alias("rule")
    )
    return rows.where(F.col("rule").isNotNull()).groupBy("source", "rule").agg(
        F.count(F.lit(1)).alias("rows")
    )


EXCLUDED_ACCOUNT_COUNTS_SQL = """
WITH r AS (SELECT 'users' AS source, email FROM users
           UNION ALL
           SELECT 'deleted_accounts', json_extract_string(metadata, '$.old_value.email')
           FROM event_log WHERE event_type = 'ACCOUNT_DELETED'),
k AS (SELECT source, CASE WHEN email IS NULL THEN 'null'
                          WHEN lower(email) LIKE '%staff.example' THEN 'suffix' END AS rule FROM r)
SELECT source, rule, count(*) AS rows FROM k WHERE rule IS NOT NULL GROUP BY 1, 2
"""


def org_membership_summary(extracts: Extracts) -> DataFrame:
    """Member entries and distinct users per organization, role name and status."""
    roles = extracts["codes"].where(F.col("kind") == "role").select(
        F.col("id").alias("role_id"), F.col("name").alias("role_name")
    )
    m = extracts["organizations"].select(
        F.col("id").alias("organization_id"), F.explode("members").alias("m")
    ).select("organization_id", "m.user_id", "m.status", "m.role_id")
    return (
        m.join(F.broadcast(roles), "role_id", "left")
        .groupBy("organization_id", "role_name", "status")
        .agg(F.count(F.lit(1)).alias("members"), F.count_distinct("user_id").alias("users"))
    )


ORG_MEMBERSHIP_SUMMARY_SQL = """
WITH m AS (SELECT o.id AS organization_id, unnest(o.members, recursive := true) FROM organizations o),
r AS (SELECT DISTINCT id, name FROM codes WHERE kind = 'role')
SELECT m.organization_id, r.name AS role_name, m.status, count(*) AS members,
       count(DISTINCT m.user_id) AS users
FROM m LEFT JOIN r ON r.id = m.role_id GROUP BY 1, 2, 3
"""


def account_link_components(extracts: Extracts) -> DataFrame:
    """Users clustered by shared organization membership: each user's component is the
    smallest user id reachable through common organizations; size counts its users."""
    edges = extracts["organizations"].select(
        F.col("id").alias("group"), F.explode("members.user_id").alias("node")
    ).where(F.col("node").isNotNull()).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), "component", "size"
    )


def _run(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(Extracts(spark, source_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__name__} over the extracts in ``source_dir``."
    return run


run_user_login_recency = _run(user_login_recency)
run_churn_by_month = _run(churn_by_month)
run_churn_reason_counts = _run(churn_reason_counts)
run_signup_cohort_churn = _run(signup_cohort_churn)
run_shared_emails = _run(shared_emails)
run_excluded_account_counts = _run(excluded_account_counts)
run_org_membership_summary = _run(org_membership_summary)
run_account_link_components = _run(account_link_components)

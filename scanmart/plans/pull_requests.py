"""Pull-request scan analytics over the PR scan attempts (``pr_queue``).

Distinct attempts: identical stored repeats count once, re-sent attempts (same content,
new id) count separately. Projected columns are de-duplicated together with the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import use_utc
from scanmart.functions import json_text, seconds_between
from scanmart.sources import Extracts

TERMINAL = ("SUCCESS", "FAIL", "NO_FILES", "ABORT")


def distinct_attempts(extracts: Extracts, *cols: str) -> DataFrame:
    keep = ["id"] + [c for c in cols if c != "id"]
    return extracts["pr_queue"].select(*keep).distinct()


def pr_outcomes_daily(extracts: Extracts) -> DataFrame:
    """Attempts and distinct PRs per UTC day of creation and status."""
    q = distinct_attempts(extracts, "review_request_id", "status", "created_on")
    return q.groupBy(F.to_date("created_on").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("review_request_id").alias("prs")
    )


PR_OUTCOMES_DAILY_SQL = """
SELECT CAST(timezone('UTC', created_on) AS DATE) AS day, status, count(*) AS attempts,
       count(DISTINCT review_request_id) AS prs
FROM (SELECT DISTINCT * FROM pr_queue) GROUP BY 1, 2
"""


def pr_turnaround_by_repository(extracts: Extracts) -> DataFrame:
    """Finished attempts per repository uid with mean and max seconds from creation to
    last update."""
    q = distinct_attempts(extracts, "repository_uid", "status", "created_on", "updated_on").where(
        F.col("status").isin(*TERMINAL)
        & F.col("updated_on").isNotNull()
        & (F.col("updated_on") >= F.col("created_on"))
    )
    d = seconds_between("created_on", "updated_on")
    return q.groupBy("repository_uid").agg(
        F.count(F.lit(1)).alias("finished"), F.avg(d).alias("avg_seconds"), F.max(d).alias("max_seconds")
    )


PR_TURNAROUND_BY_REPOSITORY_SQL = """
SELECT repository_uid, count(*) AS finished,
       avg(epoch_us(updated_on) - epoch_us(created_on)) / 1e6 AS avg_seconds,
       max(epoch_us(updated_on) - epoch_us(created_on)) / 1e6 AS max_seconds
FROM (SELECT DISTINCT * FROM pr_queue)
WHERE status IN ('SUCCESS', 'FAIL', 'NO_FILES', 'ABORT') AND updated_on IS NOT NULL
  AND updated_on >= created_on
GROUP BY 1
"""


def pr_retry_counts(extracts: Extracts) -> DataFrame:
    """PRs with two or more attempts: count, first creation, and the status of the latest
    attempt (greatest created_on, then greatest id), via a grouped max over a struct."""
    q = distinct_attempts(extracts, "review_request_id", "status", "created_on")
    per_pr = q.groupBy("review_request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("created_on").alias("first_created"),
        F.max(F.struct("created_on", "id", "status")).getField("status").alias("last_status"),
    ).where(F.col("attempts") >= 2)
    prs = extracts["review_requests"].select(
        F.col("id").alias("review_request_id"), F.col("review_request_id").alias("pr_number")
    )
    return per_pr.join(prs, "review_request_id", "left").select(
        "review_request_id", "pr_number", "attempts", "first_created", "last_status"
    )


PR_RETRY_COUNTS_SQL = """
WITH q AS (SELECT DISTINCT * FROM pr_queue),
k AS (SELECT *, row_number() OVER (PARTITION BY review_request_id ORDER BY created_on DESC, id DESC) AS rn,
             count(*) OVER (PARTITION BY review_request_id) AS attempts,
             min(created_on) OVER (PARTITION BY review_request_id) AS first_created
      FROM q)
SELECT k.review_request_id, p.review_request_id AS pr_number, k.attempts, k.first_created,
       k.status AS last_status
FROM k LEFT JOIN review_requests p ON p.id = k.review_request_id
WHERE k.rn = 1 AND k.attempts >= 2
"""


def pr_repository_mismatch(extracts: Extracts) -> DataFrame:
    """Attempts whose repository uid is NULL or differs from their PR's repository uid
    (the attempts the PR outcomes report leaves out)."""
    q = distinct_attempts(extracts, "review_request_id", "repository_uid", "status")
    prs = extracts["review_requests"].select(
        F.col("id").alias("review_request_id"), F.col("repository_uid").alias("pr_repository_uid")
    )
    return q.join(prs, "review_request_id").where(
        F.col("repository_uid").isNull() | (F.col("repository_uid") != F.col("pr_repository_uid"))
    ).select(
        "id", "review_request_id", F.col("repository_uid").alias("attempt_repository_uid"),
        "pr_repository_uid", "status",
    )


PR_REPOSITORY_MISMATCH_SQL = """
SELECT DISTINCT q.id, q.review_request_id, q.repository_uid AS attempt_repository_uid,
       p.repository_uid AS pr_repository_uid, q.status
FROM pr_queue q JOIN review_requests p ON p.id = q.review_request_id
WHERE q.repository_uid IS NULL OR q.repository_uid <> p.repository_uid
"""


def approx_top_failure_messages(extracts: Extracts, k: int = 10) -> DataFrame:
    """The k most frequent failure messages of failed attempts, with their counts.

    Counts are exact (a grouped count pre-aggregated in every task, so the cost grows with
    the number of distinct messages, not with one hot message) and therefore well inside
    the allowed error; only the top k rows are ordered.
    """
    q = extracts["pr_queue"].where(F.col("status") == "FAIL").select(
        json_text("meta", "message").alias("message")
    ).where(F.col("message").isNotNull())
    counts = q.groupBy("message").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.orderBy(F.desc("estimated_count"), F.asc("message")).limit(k)


def _run(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        use_utc(spark)
        return fn(Extracts(spark, source_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__name__} over the extracts in ``source_dir``."
    return run


run_pr_outcomes_daily = _run(pr_outcomes_daily)
run_pr_turnaround_by_repository = _run(pr_turnaround_by_repository)
run_pr_retry_counts = _run(pr_retry_counts)
run_pr_repository_mismatch = _run(pr_repository_mismatch)
run_approx_top_failure_messages = _run(approx_top_failure_messages)

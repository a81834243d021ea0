"""Churn risk: the chance that each active user deletes the account within 90 days.

Deletion events name a customer, and billing accounts link customers to users. The time before
the run instant is cut into periods of 90 days. Every user who was active at the start of a past
period is one example for it: what was known then, and whether a deletion followed within the
period. All deletions up to the run instant thus teach the model, and it scores what is known
now. Values that are overwritten later (status, last login) are not used.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import RunConfig, checkpointed, use_utc
from scanmart.plans.mart import DELETED_EVENT, deletion_payload
from scanmart.sources import Extracts

PERIOD_DAYS = 90
SCORING = RunConfig(as_of=datetime(2023, 10, 28, tzinfo=timezone.utc))
FEATURES = ("age", "has_billing", "organizations", "repositories", "scans", "scanned")


def user_deletions(extracts: Extracts) -> DataFrame:
    """(user_id, deleted_on): the earliest deletion event of any customer of the user."""
    events = extracts["event_log"].where(F.col("event_type") == DELETED_EVENT).select(
        "created_dt", deletion_payload().getField("old_value").getField("customer_id").alias("customer_id")
    )
    accounts = extracts["billing_accounts"].where("user_id is not null").select("user_id", "customer_id").distinct()
    return events.join(accounts, "customer_id").groupBy("user_id").agg(F.min("created_dt").alias("deleted_on"))


def examples(extracts: Extracts, cfg: RunConfig = SCORING) -> DataFrame:
    """One row per user and period that the user was active at the start of.

    Period 0 starts at the run instant and has no outcome yet; period k started k * 90 days
    before. Columns: user_id, period, the features as of the period's start, label.
    """
    as_of = cfg.as_of_ts()
    start = F.expr(f"make_dt_interval(period * {PERIOD_DAYS})")
    first = F.ceil(F.timestamp_diff("DAY", F.col("created_dt"), as_of) / PERIOD_DAYS)
    deletions = user_deletions(extracts)
    users = extracts["users"].select(F.col("id").alias("user_id"), "created_dt").where(F.col("created_dt") <= as_of)
    active = (
        users.join(deletions, "user_id", "left")
        .withColumn("period", F.explode(F.sequence(F.lit(0), first.cast("int"))))
        .withColumn("at", as_of - start)
        .where((F.col("created_dt") <= F.col("at")) & (F.col("deleted_on").isNull() | (F.col("deleted_on") > F.col("at"))))
    )
    billing = extracts["billing_accounts"].groupBy("user_id").agg(F.min("created_dt").alias("billed_on"))
    # A scan belongs to the period before which it is recent.
    since = lambda moment: F.floor(F.timestamp_diff("SECOND", F.col(moment), as_of) / (86400 * PERIOD_DAYS)).cast("int")
    repositories = extracts["repositories"].select(F.col("id").alias("repository_id"), "organization_id", "created_dt")
    scans = (
        extracts["scan_history"].where(F.col("started_on") <= as_of).groupBy("repository_id", since("started_on").alias("period"))
        .agg(F.count_distinct("id").alias("scans")).join(repositories, "repository_id")
        .groupBy("organization_id", "period").agg(F.sum("scans").alias("scans"))
    )
    made = repositories.where(F.col("created_dt") <= as_of).groupBy("organization_id", since("created_dt").alias("made")).count()
    members = extracts.entries("organizations", "members").groupBy("user_id", "organization_id").agg(F.min("created_dt").alias("joined"))
    joined = active.select("user_id", "period", "at").join(members, "user_id").where("joined <= at")
    belongs = joined.join(scans, ["organization_id", "period"], "left").groupBy("user_id", "period").agg(
        F.count("*").alias("organizations"), F.sum("scans").alias("scans")
    )
    owns = joined.join(made, "organization_id").where("made >= period").groupBy("user_id", "period").agg(F.sum("count").alias("repositories"))
    known = active.join(billing, "user_id", "left").join(belongs, ["user_id", "period"], "left").join(owns, ["user_id", "period"], "left")
    amount = lambda name: F.log1p(F.coalesce(F.col(name), F.lit(0)).cast("double")).alias(name)
    return known.select(
        "user_id", "period", F.log1p(F.timestamp_diff("DAY", F.col("created_dt"), F.col("at")).cast("double")).alias("age"),
        F.coalesce((F.col("billed_on") <= F.col("at")).cast("double"), F.lit(0.0)).alias("has_billing"),
        amount("organizations"), amount("repositories"), amount("scans"), (F.coalesce("scans", F.lit(0)) > 0).cast("double").alias("scanned"),
        F.coalesce(F.col("deleted_on") <= F.col("at") + F.expr(f"make_dt_interval({PERIOD_DAYS})"), F.lit(False)).cast("double").alias("label"),
    )


def churn_risk_scores(extracts: Extracts, cfg: RunConfig = SCORING) -> DataFrame:
    """(user_id, risk) of every user active at the run instant, from 0 to 1.

    Without a past deletion, or without a user who stayed, every risk is that share (0 or 1).
    """
    rows = checkpointed(examples(extracts, cfg))
    past, now = rows.where("period > 0"), rows.where("period = 0")
    share = past.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return now.select("user_id", F.lit(share).alias("risk"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=100),
    ]).fit(past)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("risk"))


def run_churn_risk_scores(spark: SparkSession, source_dir: str, cfg: RunConfig = SCORING) -> DataFrame:
    use_utc(spark)
    return churn_risk_scores(Extracts(spark, source_dir), cfg)

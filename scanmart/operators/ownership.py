"""The ownership chain repository -> organization -> tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmart.sources import Extracts


def ownership(extracts: Extracts) -> DataFrame:
    """One row per repository whose organization and tenant both exist.

    Inner joins, so repositories with an orphan organization or tenant vanish, as they do
    in every owner-attributed report. The result is a dimension (one row per repository)
    that the fact tables join to; Spark's adaptive planner broadcasts it when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both
    sides, splitting skewed fact partitions (one repository may own a large share of the
    scans) when ``spark.sql.adaptive.skewJoin.enabled`` is on.
    """
    repos = extracts["repositories"].select(
        F.col("id").alias("repository_id"),
        F.col("uid").alias("repository_uid"),
        F.col("name").alias("repository_name"),
        "organization_id",
    )
    orgs = extracts["organizations"].select(
        F.col("id").alias("organization_id"),
        F.col("slug").alias("organization_slug"),
        "tenant_id",
    )
    tenants = extracts["tenants"].select(
        F.col("id").alias("tenant_id"), F.col("uid").alias("tenant_uid")
    )
    return repos.join(orgs, "organization_id").join(tenants, "tenant_id")

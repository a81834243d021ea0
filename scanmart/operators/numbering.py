"""Consecutive row numbers 1..n in a global order, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanmart.config import checkpointed


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "id") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ties between fully equal rows arbitrary).

    A global ``row_number()`` window moves every row into one task. Instead the rows are
    range-partitioned on the order (the sampler splits even a heavily repeated leading key
    across partitions by the later keys), sorted within each partition, and checkpointed so
    that positions and partition sizes come from one materialisation. Each row's number is
    its position in its partition plus the sizes of the partitions before it; the offsets
    table has one row per partition, so broadcasting it is bounded by the partition count.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
    )
    # monotonically_increasing_id packs (partition << 33) + index within the partition.
    ranged = ranged.withColumn(
        "_pos", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(1 << 33)
    )
    ranged = checkpointed(ranged)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_off") + F.col("_pos") + 1).drop("_pid", "_pos", "_off")

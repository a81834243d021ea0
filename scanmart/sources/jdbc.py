"""JDBC reads with range-partitioned parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partitioning: tuple[str, int, int, int] | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read a table or a parenthesised subquery from a database.

    With ``partitioning = (column, lower, upper, n)`` Spark issues ``n`` range queries on
    ``column`` in parallel; without it the table is read by one task, which only suits small
    lookups. Column pruning and simple filters are pushed into the generated SQL.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetchsize))
    )
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partitioning is not None:
        column, lower, upper, n = partitioning
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(n))
        )
    return reader.load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    batchsize: int = 10_000,
    truncate: bool = False,
) -> None:
    """Write a DataFrame to a database table, one batched connection per partition.

    ``mode='overwrite'`` with ``truncate=True`` empties the table and keeps its DDL; unlike
    the Parquet snapshots this is not atomic, because the database commits per partition.
    """
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .option("truncate", "true" if truncate else "false")
    )
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()

"""Conform a load's output to its mart table: order, types, constraints and audit stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmart.schemas import mart_columns


def checked(col: Column, table: str, name: str, nullable: bool, max_chars: int | None) -> Column:
    """The column, or a runtime error when it breaks a NOT NULL or length constraint.

    Parquet and the DataFrame writer do not enforce these constraints themselves, so the
    checks run inside the write's projection and fail the task (and the load) on the first
    offending row. Length counts characters, not bytes.
    """
    cond = None
    if not nullable:
        cond = col.isNull()
    if max_chars is not None:
        too_long = F.char_length(col) > max_chars
        cond = too_long if cond is None else (cond | too_long)
    if cond is None:
        return col
    rules = []
    if not nullable:
        rules.append("NOT NULL")
    if max_chars is not None:
        rules.append(f"at most {max_chars} characters")
    message = F.lit(f"mart constraint broken: {table}.{name} must be {' and '.join(rules)}")
    return F.when(cond, F.raise_error(message)).otherwise(col)


def conform(df: DataFrame, table: str, last_job_date: Column) -> DataFrame:
    """Select the mart table's columns in order, cast to their types, check constraints and
    stamp ``last_job_date``.

    Columns are bound by name. A NULL in a nullable column stays NULL (defaults only apply
    to columns a load leaves out, and every load supplies all of them).
    """
    cols = []
    for name, type_, nullable, max_chars in mart_columns(table):
        if name == "last_job_date":
            cols.append(last_job_date.alias(name))
            continue
        c = F.col(name).cast(type_)
        cols.append(checked(c, table, name, nullable, max_chars).cast(type_).alias(name))
    return df.select(*cols)

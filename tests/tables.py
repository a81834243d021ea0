"""Small made-up extracts for tests: write rows as a folder of Parquet tables."""

from __future__ import annotations

import os
import tempfile

from scanmart.sources.extracts import RAW_SCHEMAS

EMPTY = {name: [] for name in RAW_SCHEMAS}


def write_extracts(spark, tables: dict[str, list[tuple]], base: str | None = None) -> str:
    """Write every raw table (missing ones empty) under a new folder and return it."""
    folder = base or tempfile.mkdtemp(prefix="scanmart-extract-")
    for name, ddl in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder

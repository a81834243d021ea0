"""Dated report bundles: several named reports exported together, all or none."""

from __future__ import annotations

import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

BUNDLE_MANIFEST = "report string, folder string, rows long, run string"


def folder_name(sheet: str) -> str:
    """A file-system friendly folder name for a sheet name."""
    return re.sub(r"[^0-9A-Za-z]+", "_", sheet).strip("_").lower()


def export_bundle(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    root: str,
    date: str,
    fmt: str = "csv",
) -> DataFrame:
    """Write each report with a header row under ``<root>/<date>/<run>/<report>`` and
    publish the bundle by appending its manifest (``<root>/<date>/_manifest``) once every
    report is written. Returns (report, rows).

    A sorted report keeps its order in the export: Spark range-partitions a global sort and
    writes partition i to part file i, so reading the part files in name order restores it.
    If any report fails, nothing is appended to the manifest and the bundle stays
    unpublished.
    """
    run = uuid.uuid4().hex
    base = os.path.join(root, date, run)

    def export(item):
        sheet, df = item
        path = os.path.join(base, folder_name(sheet))
        # Cached so that the row count and the export share one computation.
        df = df.persist()
        try:
            rows = df.count()
            writer = df.write.mode("error")
            if fmt == "csv":
                # Text is exported unchanged: blanks stay, quotes are doubled as spreadsheets expect.
                writer.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            else:
                writer.format(fmt).save(path)
        finally:
            df.unpersist()
        return sheet, path, rows, run

    # The reports are independent jobs; they run concurrently and the bundle is published
    # only after all of them are written.
    with ThreadPoolExecutor(max_workers=len(reports) or 1) as pool:
        written = list(pool.map(export, reports.items()))
    manifest = spark.createDataFrame(written, BUNDLE_MANIFEST)
    manifest.coalesce(1).write.mode("append").json(os.path.join(root, date, "_manifest"))
    return spark.createDataFrame([(s, n) for s, _, n, _ in written], "report string, rows long")

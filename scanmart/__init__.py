"""Spark jobs for the usage and operations data of a multi-tenant code-scanning service.

The package rebuilds a reporting mart from raw extracts (Parquet or JDBC), produces the
usage and queue-health report bundles, and runs the analytics around them. Every job is a
DataFrame plan: inputs are read lazily, transforms are built-in Spark expressions, and
results are written by Spark executors, never gathered on the driver.
"""

from scanmart.config import RunConfig, DEFAULT_AS_OF

__all__ = ["RunConfig", "DEFAULT_AS_OF"]

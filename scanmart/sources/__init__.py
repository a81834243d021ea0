"""Readers for the raw operational extracts (Parquet folders or a JDBC database)."""

from scanmart.sources.extracts import Extracts, RAW_TABLES

__all__ = ["Extracts", "RAW_TABLES"]

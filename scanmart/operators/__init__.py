"""Reusable table transforms built from DataFrame operations."""

"""Structured Streaming jobs: the raw tables read as streams of arriving files."""

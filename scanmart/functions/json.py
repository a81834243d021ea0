"""JSON text columns read schema-on-read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text(col: Column | str, key: str) -> Column:
    """Top-level field ``key`` of a JSON text column, as text.

    Strings come back unescaped; JSON null, a missing key, a null column or text that is
    not JSON all give NULL.
    """
    return F.get_json_object(F.col(col) if isinstance(col, str) else col, f"$.{key}")


def is_json(text: Column) -> Column:
    """Whether text is exactly one JSON value; false for empty text, NULL for NULL."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.when(text.isNotNull(), False))


def json_number_text(col: Column | str, key: str) -> Column:
    """Top-level field ``key`` as the text it was written with.

    A JSON number keeps its digits (exponent form included), a JSON string gives its
    content, JSON null or a missing key gives NULL. Reading the field as a string keeps
    exact decimals that a floating-point parse would lose.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, f"`{key}` string").getField(key)


def rounded_eloc(data: Column | str) -> Column:
    """Lines of code from a usage snapshot's JSON ``data``: ``eloc`` read as an exact
    decimal and rounded half away from zero (12.5 -> 13, -12.5 -> -13).

    Text that is not a number raises an error (ANSI cast), so a bad snapshot fails the job
    instead of loading as NULL.
    """
    text = json_number_text(data, "eloc")
    return F.round(text.cast("decimal(38,19)"), 0).cast("long")

"""Helpers to avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_pushdown(value: Column) -> Column:
    """Return the same value, wrapped to block predicate pushdown of later filters on it.

    Spark pushes a filter below a projection by inlining the projected expressions, which evaluates them
    twice. It does not inline generators, so the value is wrapped in one that yields exactly one row.
    """
    return explode(array(value))

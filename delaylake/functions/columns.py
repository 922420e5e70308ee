"""General helpers for building expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def optimization_barrier(value: Column) -> Column:
    """Prevent Catalyst from inlining ``value`` into downstream expressions.

    Without this, a filter on a parsed field is pushed below the parse, which then runs twice. The
    result is a one-row generator, so it must be used at the top level of a ``select``.
    """
    return F.explode(F.array(value))


def literal_map(entries: Mapping[str, str]) -> Column:
    """Build a literal map column from a small mapping."""
    return F.create_map(*(F.lit(text) for entry in entries.items() for text in entry))

"""Helpers for building SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]


def double(value: float | None) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def texts(values: Iterable[str]) -> str:
    """Format column or rule names as a comma-separated list of string literals."""
    return ", ".join(f"'{value}'" for value in values)


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null if that is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def first_match(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE WHEN`` expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END"


def assert_expr(condition: str, message: str) -> str:
    """Build a filter that keeps every row but fails with ``message`` if ``condition`` is false or null."""
    return f"assert_true({condition}, {message}) IS NULL"


def explode_rows(rows: Iterable[dict[str, str]]) -> str:
    """Build a generator expression that expands each input row into the given {column: expression} rows."""
    structs = (
        "struct(" + ", ".join(f"{value} AS {name}" for name, value in row.items()) + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"

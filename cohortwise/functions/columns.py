"""Spark SQL expression builders.

These use SQL strings because wide expressions, such as a distance over every feature, take one JVM call
as a string but hundreds as ``Column`` objects.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL"`` keyword arguments."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a full-precision DOUBLE literal."""
    return f"({float(value)!r}D)"


def string(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(string, values))


def timestamp_literal(value: datetime | None) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return (
        "CAST(NULL AS TIMESTAMP_NTZ)"
        if value is None
        else f"TIMESTAMP_NTZ '{value.isoformat()}'"
    )


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def is_finite(value: str) -> str:
    """Build a predicate that is false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast the value to DOUBLE, replacing NaN and infinities with null."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def elapsed_days(start: str, end: str) -> str:
    """Count the full 24-hour periods between two timestamps, so 23:00 to 01:00 the next day is 0."""
    return f"bigint(extract(DAY FROM {end} - {start}))"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even as NumPy does: scale, round to the nearest integer, then scale back."""
    return f"(rint({value} * 1e{decimals}) / 1e{decimals})"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability. Extreme values saturate at 0 or 1."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def uniform(*keys: str) -> str:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {2**53}D)"


def squared_distance(left: Iterable[str], right: Iterable[str]) -> str:
    """Build the squared Euclidean distance, unrolled so that Spark can generate code for it."""
    return total(f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True))


def total(terms: Iterable[str]) -> str:
    """Sum the terms as a balanced tree to limit expression depth on wide tables."""
    terms = list(terms)
    if len(terms) <= 16:
        return f"({' + '.join(terms) or '0'})"
    half = len(terms) // 2
    return f"({total(terms[:half])} + {total(terms[half:])})"


def array_elements(array_column: str, length: int) -> list[str]:
    """Return one expression per element of a fixed-length array column."""
    return [f"{array_column}[{index}]" for index in range(length)]

"""Strict number parsing for text fields.

Spark's string casts follow Java and accept forms such as ``2d``, ``NaN`` and
``Infinity``. Message fields are only numbers when they are plain decimal
literals: an optional sign, digits with an optional fraction, an optional
exponent, and surrounding white space. Anything else parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal with optional exponent; white space around it is allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# An integer literal; white space around it is allowed.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def _guarded(value: Column, pattern: str, type_name: str) -> Column:
    return F.when(value.rlike(pattern), value.try_cast(type_name))


def parse_float32(value: Column) -> Column:
    """Decimal text to a 32-bit float; null when not a finite number."""
    parsed = _guarded(value, DECIMAL_PATTERN, "float")
    return F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def parse_double(value: Column) -> Column:
    """Decimal text to a double; null when not a finite number."""
    parsed = _guarded(value, DECIMAL_PATTERN, "double")
    return F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def parse_long(value: Column) -> Column:
    """Integer text to a 64-bit integer; null when not an integer or out of range."""
    return _guarded(value, INTEGER_PATTERN, "bigint")


def parse_int(value: Column) -> Column:
    """Integer text to a 32-bit integer; null when not an integer or out of range."""
    return _guarded(value, INTEGER_PATTERN, "int")

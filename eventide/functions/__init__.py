"""Column expressions shared by the operators: splitting, number parsing,
key-value attributes, JSON click fields and order timestamps."""

from eventide.functions.text import split_fields, quote_pattern
from eventide.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_double,
    parse_float32,
    parse_int,
    parse_long,
)

__all__ = [
    "split_fields",
    "quote_pattern",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "parse_double",
    "parse_float32",
    "parse_int",
    "parse_long",
]

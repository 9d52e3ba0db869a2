"""Typed access to JSON payload fields through Spark's VARIANT type.

``from_json`` turns a JSON number into text when the target field is a
string, so it cannot tell ``"uid": "7"`` from ``"uid": 7``. Parsing the payload
once with ``try_parse_json`` keeps each field's JSON type, which the checks
below read with ``schema_of_variant``. Invalid, truncated or empty text
parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]

# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999, the timestamp range.
_MIN_EPOCH_MS = -62135596800000
_MAX_EPOCH_MS = 253402300799999


def parse_payload(value: Column) -> Column:
    """JSON text to VARIANT; null for text that is not one whole JSON value.

    The parser stops after the first value, so ``{..} junk`` would pass. Read as
    the first of exactly two elements of an array, it does not. An object that
    repeats a key is not valid either: which of its values is meant is unknown.
    The text is parsed once.
    """
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(",0]")))
    elements = F.array(F.try_variant_get(both, "$", "array<variant>"))
    return F.get(F.get(F.filter(elements, lambda e: F.size(e) == 2), F.lit(0)), F.lit(0))


def json_type(payload: Column, field: str) -> Column:
    """JSON type name of a top-level field (``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``OBJECT<..>``, ``VOID`` for
    JSON null); null when the field is absent or the payload is not an object."""
    return F.schema_of_variant(F.try_variant_get(payload, f"$.{field}", "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(_NUMBER_TYPES) | kind.startswith("DECIMAL")


def scalar_field(payload: Column, field: str) -> Column:
    """JSON type and text of a top-level field, as a struct (``kind``, ``text``).

    Looking into a VARIANT is costly. Computed once, this is all that the typed
    readings below need.
    """
    return F.struct(json_type(payload, field).alias("kind"), F.try_variant_get(payload, f"$.{field}", "string").alias("text"))


def as_string(scalar: Column) -> Column:
    """The text of a field that is a JSON string, with escapes decoded; null otherwise."""
    return F.when(scalar["kind"] == "STRING", scalar["text"])


def as_number(scalar: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a double."""
    kind, text = scalar["kind"], scalar["text"]
    return F.when(_is_number(kind) | ((kind == "STRING") & text.rlike(DECIMAL_PATTERN)), text.try_cast("double"))


def as_integer(scalar: Column) -> Column:
    """A JSON integer, or a string holding an integer, as a 64-bit integer."""
    kind, text = scalar["kind"], scalar["text"]
    return F.when(kind.isin(_INTEGER_TYPES) | ((kind == "STRING") & text.rlike(INTEGER_PATTERN)), text.try_cast("bigint"))


def as_epoch_millis(scalar: Column) -> Column:
    """An integer field read as epoch milliseconds (UTC); null when absent,
    not an integer or outside the timestamp range."""
    ms = as_integer(scalar)
    return F.when(ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(ms))

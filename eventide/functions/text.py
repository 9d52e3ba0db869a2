"""Field splitting with the semantics of Java's ``String.split``.

Message producers and the original consumers split payloads with
``String.split(sep)``, which keeps leading and inner empty fields but drops
trailing ones. Spark's ``split`` keeps every empty field, so the recipe is:

* an empty string gives one empty field ``[""]``;
* otherwise strip trailing separators; if nothing is left the result is
  ``[]``, else ``split`` of the rest.

Everything is a native expression (``trim(TRAILING ...)`` and ``split``), so
it is code-generated and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_pattern(sep: str) -> str:
    """Escape a literal separator for use as a Java regular expression."""
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", sep)


def split_fields(value: Column, sep: str) -> Column:
    """Split ``value`` on the literal single-character ``sep``, keeping inner
    and leading empty fields and dropping trailing ones. Null stays null."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    stripped = F.rtrim(value, F.lit(sep))
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quote_pattern(sep), -1))
    )

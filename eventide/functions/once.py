"""Evaluate costly per-row expressions exactly once.

The optimizer pushes filters below projections by copying the projected
expression into the filter, so a parse used by both a ``where`` and a
``select`` would run twice per row (and a chain of parses many times).
Projecting through a one-row ``inline`` generator materialises the values:
filters above it cannot be rewritten in terms of its input. The generator is
code-generated and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the named columns added, each evaluated once per row.

    The existing columns pass through the generator unchanged, so the
    partitioning of ``df`` still holds for them afterwards.
    """
    keep = [F.col(c) for c in df.columns if c not in columns]
    added = [expr.alias(name) for name, expr in columns.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*added))))


def handle_errors(parsed: DataFrame, on_error: str = "keep", error: str = "error") -> DataFrame:
    """Apply a bad-record policy to parsed rows with an ``error`` column.

    ``keep`` returns every row (route rejects with ``error`` to their own
    table), ``drop`` keeps valid rows only, ``fail`` stops the job at the
    first bad record with its reason (batch or stream alike).
    """
    if on_error == "keep":
        return parsed
    if on_error == "drop":
        return parsed.where(F.col(error).isNull())
    if on_error == "fail":
        check = F.when(F.col(error).isNotNull(), F.raise_error(F.concat(F.lit("bad record: "), F.col(error))))
        return parsed.withColumn(error, F.coalesce(check.cast("string"), F.col(error)))
    raise ValueError("on_error must be 'keep', 'drop' or 'fail'")

"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canonical(value):
    """A hashable, engine-neutral form of one cell: floats to 8 significant
    digits, timestamps as naive UTC text (midnight collapses to the date)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.8g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.8g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((canonical(k), canonical(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    return value


def counted(rows) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in rows)


def diff(spark_df, duck_relation, show: int = 5) -> str | None:
    """None when the Spark DataFrame and the DuckDB result hold the same rows
    (columns by position); else a short report."""
    duck_columns = [d[0] for d in duck_relation.description]
    duck_rows = duck_relation.fetchall()
    if list(spark_df.columns) != duck_columns:
        return f"columns differ: {spark_df.columns} vs {duck_columns}"
    a = counted(tuple(r) for r in spark_df.collect())
    b = counted(duck_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"rows {sum(a.values())} vs {sum(b.values())}; only in spark: {only_a}; "
            f"only in SQL result: {only_b}")

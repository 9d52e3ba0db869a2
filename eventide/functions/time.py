"""Order timestamps and their labels.

Order producers write ``yyyy-MM-dd HH:mm:ss``, sometimes followed by
``.sss`` where the fraction repeats the seconds rather than giving
milliseconds. Only the first 19 characters are parsed; a short, malformed or
impossible date (such as 2026-02-30) gives null.

Wall-clock times are interpreted in the session time zone. Jobs in this
library run with ``spark.sql.session.timeZone=UTC`` (see
:func:`eventide.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_LABEL = "yyyyMMdd"
MINUTE_LABEL = "HH:mm"
_ORDER_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def order_timestamp(text: Column) -> Column:
    """Parse the first 19 characters of ``text`` as an order time."""
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(_ORDER_TIME_SHAPE), F.try_to_timestamp(head, F.lit(ORDER_TIME_FORMAT)))


def day_label(ts: Column) -> Column:
    """``yyyyMMdd`` label of a timestamp; null for null."""
    return F.date_format(ts, DAY_LABEL)


def minute_label(ts: Column) -> Column:
    """``HH:mm`` label of a timestamp; null for null."""
    return F.date_format(ts, MINUTE_LABEL)

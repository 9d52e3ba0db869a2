"""Intake monitoring over landed feeds: records per partition and hour."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.feeds import distinct_records, record_key


def partition_offsets(feed: DataFrame) -> DataFrame:
    """Distinct records, offset range and null payloads per (topic,) partition."""
    key = record_key(feed)
    group = key[:-1]
    records = distinct_records(feed.select(*key, F.col("value").isNull().alias("is_null")))
    return records.groupBy(*group).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if("is_null").alias("nulls"),
    )


def hourly_intake(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct records and empty payloads per feed and UTC hour of
    ``msg_time``. Each feed is narrowed to its record key, hour and an
    emptiness flag before the union, so only small rows are shuffled."""
    parts = []
    for name, feed in feeds.items():
        key = record_key(feed)
        topic = F.col("topic") if "topic" in key else F.lit(None).cast("string")
        parts.append(feed.select(
            F.lit(name).alias("feed"), topic.alias("topic"), "msg_partition", "msg_offset",
            F.window("msg_time", "1 hour")["start"].alias("hour"),
            (F.col("value").isNull() | (F.col("value") == "")).alias("empty"),
        ))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return distinct_records(union).groupBy("feed", "hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("empty").alias("empty")
    )

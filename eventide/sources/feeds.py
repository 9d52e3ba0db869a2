"""Landed message feeds.

A feed table holds one row per consumed record: ``msg_partition``,
``msg_offset``, ``msg_key``, ``value`` and ``msg_time`` (plus ``topic`` for
multi-topic feeds). A record is identified by its (topic,) partition and
offset; at-least-once delivery lands some records twice as exact copies, so
every job counts a record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_KEY = ("msg_partition", "msg_offset")
TOPIC_RECORD_KEY = ("topic", "msg_partition", "msg_offset")

FEED_SCHEMA = "msg_partition INT, msg_offset BIGINT, msg_key STRING, value STRING, msg_time TIMESTAMP"
TOPIC_FEED_SCHEMA = "topic STRING, " + FEED_SCHEMA


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def record_key(df: DataFrame) -> list[str]:
    """The identifying columns of a feed's records."""
    return list(TOPIC_RECORD_KEY if "topic" in df.columns else RECORD_KEY)


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record.

    Copies of a record are exact, so whole-row de-duplication keeps exactly
    one row per record key. Call it after narrowing a feed to the columns a
    job needs (and, where a parse shrinks rows, after parsing). It plans as a
    hash aggregate with a map-side combine: copies are collapsed inside each
    task before the shuffle, so even a record repeated a huge number of times
    sends at most one row per task. The shuffle hashes the whole row, which
    includes the unique record key, so it spreads evenly whatever the skew of
    the payload.
    """
    return df.distinct()

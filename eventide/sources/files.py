"""File, socket and Kafka sources for tables and streams.

Streams read only what a file landing or topic offers: a file stream picks up
files that exist at start and every file that arrives later, oldest first,
``max_files_per_trigger`` at a time, and remembers what it has read in the
query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.feeds import FEED_SCHEMA, TOPIC_FEED_SCHEMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a table, one row per line in ``value``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1,
                 root: str | None = None) -> DataFrame:
    """Lines of newly arrived text files as a stream: ``file_name``,
    ``file_time`` (the file's modification time) and ``value``.

    ``path`` may be a folder (searched recursively, for dated subfolders) or
    a glob such as ``landing/*/*.log``. With ``root`` given, ``file_name`` is
    the path relative to it.
    """
    reader = spark.readStream.format("text")
    if not any(ch in path for ch in "*?[{"):
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(path)
    file_path = F.col("_metadata.file_path")
    if root:
        prefix = root.rstrip("/") + "/"
        file_path = F.regexp_replace(file_path, r"^file:(//)?", "")
        file_path = F.when(file_path.startswith(prefix), F.substring(file_path, len(prefix) + 1, 1 << 30)).otherwise(file_path)
    return lines.select(file_path.alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("file_time"), "value")


def stream_table(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_feed(spark: SparkSession, path: str, topics: bool = False, max_files_per_trigger: int | None = 1) -> DataFrame:
    """A landed message feed (see :mod:`eventide.sources.feeds`) as a stream."""
    return stream_table(spark, path, TOPIC_FEED_SCHEMA if topics else FEED_SCHEMA, max_files_per_trigger)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, for development only: a socket cannot be
    replayed, so a restarted query loses what it had not processed."""
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()


def stream_topics(spark: SparkSession, servers: str, topics: list[str] | str,
                  starting_offsets: str = "earliest", min_partitions: int | None = None) -> DataFrame:
    """Kafka topics as a message feed stream with the landed feed's columns.

    Reads directly from the brokers (one task per topic partition, or more
    with ``min_partitions``); positions are kept in the query checkpoint.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics if isinstance(topics, str) else ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_time"),
    )

"""Streaming word counts and the message relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import counts as ops
from eventide.sources.feeds import TOPIC_RECORD_KEY
from eventide.sources.files import stream_socket
from eventide.sources.sinks import publish, write_batch_deltas
from eventide.streaming.runner import once_per_record, per_batch, start, with_metrics


def start_file_word_counts(lines: DataFrame, out: str, checkpoint: str, sep: str = ",",
                           available_now: bool = False, every: str | None = None,
                           metrics: str | None = None) -> StreamingQuery:
    """Count tokens per file within each batch of a landing-folder stream.

    ``lines`` comes from :func:`eventide.sources.files.stream_lines`. Each
    batch's counts (``file_name``, ``word``, ``count``) go to partition
    ``batch_id=N`` of ``out``; nothing carries over between batches.
    With ``metrics``, each batch's line count and processing time are stored in
    the table at that path (see :func:`eventide.streaming.runner.batch_metrics`).
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        counts = ops.word_counts(ops.tokens(batch, sep, keep=["file_name"]), by=["file_name"])
        write_batch_deltas(counts, out, batch_id)

    return start(per_batch(lines, with_metrics(emit, metrics) if metrics else emit), checkpoint, every, available_now)


def start_socket_word_counts(spark: SparkSession, host: str, port: int, out: str, checkpoint: str, sep: str = ",",
                             every: str | None = "5 seconds") -> StreamingQuery:
    """Comma token counts per micro-batch over lines read from a socket, for
    development: a socket cannot replay, so a restart loses unread lines."""
    lines = stream_socket(spark, host, port)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch_deltas(ops.word_counts(ops.tokens(batch, sep)), out, batch_id)

    return start(per_batch(lines, emit), checkpoint, every)


def start_topic_word_counts(feed: DataFrame, out: str, checkpoint: str, sep: str = " ",
                            stop: tuple[str, ...] = ops.STOP_TOKENS, available_now: bool = False,
                            every: str | None = None) -> StreamingQuery:
    """Count space-separated tokens of each micro-batch of a topic feed,
    without the stop tokens; ``word``, ``count`` per batch in ``out``."""
    messages = feed.select(*TOPIC_RECORD_KEY, "value")

    def emit(batch: DataFrame, batch_id: int) -> None:
        words = ops.tokens(batch.where(F.col("value").isNotNull()), sep)
        write_batch_deltas(ops.word_counts(ops.drop_tokens(words, stop)), out, batch_id)

    once = once_per_record(emit, f"{checkpoint.rstrip('/')}-received", topics=True)
    return start(per_batch(messages, once), checkpoint, every, available_now)


def summed_counts(spark: SparkSession, out: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-batch counts added up over all batches."""
    return spark.read.parquet(out).groupBy(*by, "word").agg(F.sum("count").cast("bigint").alias("count"))


def relay_target(source_topic: str, target_topic: str) -> str:
    """Refuse to relay a topic into itself, which would loop forever."""
    if not target_topic or target_topic == source_topic:
        raise ValueError("the relay target topic must differ from the source topic")
    return target_topic


def start_relay(feed: DataFrame, source_topic: str, target_topic: str, checkpoint: str, suffix: str = "--read",
                servers: str | None = None, folder: str | None = None, available_now: bool = False,
                every: str | None = None) -> StreamingQuery:
    """Tag every message of ``source_topic`` with ``suffix`` and republish it
    without a key to ``target_topic``.

    Publishing runs on the executors: to Kafka when ``servers`` is given,
    otherwise into ``folder`` (partition ``batch_id=N`` per micro-batch, with
    ``msg_partition``, ``msg_offset`` and ``value`` naming the source record).
    Delivery is at-least-once; a replayed batch overwrites its folder partition.
    """
    relay_target(source_topic, target_topic)
    if not servers and not folder:
        raise ValueError("give Kafka servers or a target folder")
    messages = feed.where(F.col("topic") == source_topic).select(*TOPIC_RECORD_KEY, "value")
    tagged = ops.tag_messages(messages, suffix)

    def emit(batch: DataFrame, batch_id: int) -> None:
        if servers:
            publish(batch, servers, target_topic)
        else:
            write_batch_deltas(batch.select("msg_partition", "msg_offset", "value"), folder, batch_id)

    once = once_per_record(emit, f"{checkpoint.rstrip('/')}-received", topics=True)
    return start(per_batch(tagged, once), checkpoint, every, available_now)


def relayed_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages relayed in each micro-batch."""
    return spark.read.parquet(folder).groupBy("batch_id").agg(F.count(F.lit(1)).alias("messages"))

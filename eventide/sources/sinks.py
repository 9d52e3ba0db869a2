"""Sinks: previews, text part files, quarantine tables, SQL tables via
JDBC, republishing to Kafka and replay-safe counter tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VALID = "valid"
REJECTED = "rejected"


def preview(df: DataFrame, n: int = 10) -> None:
    """Print the first ``n`` rows of a batch table (the console sink of a
    stream is :func:`eventide.streaming.runner.console`)."""
    df.show(n, truncate=False)


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """Save one string column as text part files, one line per row."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def write_quarantined(parsed: DataFrame, path: str, error: str = "error", mode: str = "overwrite") -> DataFrame:
    """Write parsed rows once, split by a ``status`` partition column into
    ``valid`` rows and ``rejected`` rows that keep their ``error`` reason.

    One pass writes both tables; readers prune to the partition they need.
    Returns the table written, which may be empty.
    """
    status = F.when(F.col(error).isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
    split = parsed.withColumn("status", status)
    split.write.mode(mode).partitionBy("status").parquet(path)
    return parsed.sparkSession.read.schema(split.schema).parquet(path)


def read_quarantined(spark: SparkSession, path: str, status: str, columns: Sequence[str]) -> DataFrame:
    """Read the ``valid`` or ``rejected`` part of a quarantined table."""
    return spark.read.parquet(path).where(F.col("status") == status).select(*columns)


def write_jdbc(df: DataFrame, url: str, table: str, column_types: dict[str, str] | None = None,
               properties: dict[str, str] | None = None, batch_size: int = 1000,
               num_partitions: int | None = None) -> None:
    """Append rows to a SQL table through Spark's JDBC writer.

    Columns are cast to ``column_types`` first (for example
    ``{"result": "decimal(10,0)"}`` rounds half away from zero, as the target
    column would). Rows are inserted in batches per partition and empty
    partitions open no connection. A failed insert fails the Spark job, so a
    streaming batch that calls this is retried rather than lost; appends are
    at-least-once.
    """
    out = df
    for name, type_name in (column_types or {}).items():
        out = out.withColumn(name, F.col(name).cast(type_name))
    if num_partitions:
        out = out.coalesce(num_partitions)
    writer = out.write.mode("append").option("batchsize", str(batch_size))
    writer.jdbc(url=url, table=table, properties=dict(properties or {}))


def publish(df: DataFrame, servers: str, topic: str, key: str | None = None, value: str = "value") -> None:
    """Publish rows to a Kafka topic, unkeyed or keyed by column ``key``.

    Needs the Spark Kafka connector on the classpath. The write runs on the
    executors; Kafka delivery is at-least-once.
    """
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    (df.select(key_col.alias("key"), F.col(value).cast("string").alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_to_folder(df: DataFrame, folder: str, topic: str, source: str) -> DataFrame:
    """Publish messages to a topic kept as Parquet files in ``folder/topic``, and return that topic.

    ``source`` is the topic the messages come from; publishing back to it
    would feed them to their own consumer and is refused. A repeated run adds
    the messages again (at-least-once, as with a broker).
    """
    if topic == source:
        raise ValueError(f"cannot publish to the source topic {source!r}")
    path = f"{folder.rstrip('/')}/{topic}"
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_batch_deltas(deltas: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's per-key deltas as partition ``batch_id=N``.

    A replayed batch replaces its own earlier deltas instead of adding them again.
    """
    deltas.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={int(batch_id)}")


def increment_counters(deltas: DataFrame, make_client, hash_name: str, key: str, value: str) -> None:
    """Add per-key deltas to an external hash of counters (``HINCRBY``) from
    the executors. ``make_client`` builds a client inside each task. Plain
    increments are not replay-safe; prefer :func:`write_batch_deltas`."""
    def send(rows):
        client = make_client()
        for row in rows:
            client.hincrby(hash_name, row[key], int(row[value]))

    deltas.select(key, value).foreachPartition(send)

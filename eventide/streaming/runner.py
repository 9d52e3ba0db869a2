"""Starting streams, per-batch processing and batch metrics."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.operators.positions import merged_ranges, received_ranges, unseen_records
from eventide.sources.batch_table import BatchTable
from eventide.sources.sinks import write_batch_deltas

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE = "spark.sql.streaming.stateStore"


def use_disk_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB (disk-backed) instead of the JVM heap.
    Takes effect for queries started afterwards with a new checkpoint.

    A batch stores only what it changed; whole snapshots follow in the background.
    State rows aren't counted, since that takes an extra lookup for every write."""
    spark.conf.set(f"{_STATE_STORE}.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", True)
    spark.conf.set(f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows", False)


def with_trigger(writer: DataStreamWriter, every: str | None = None, available_now: bool = False) -> DataStreamWriter:
    """Run every ``every`` (such as ``"5 seconds"``), or process everything
    available now in source-limited batches and stop (backfills, tests)."""
    if available_now:
        return writer.trigger(availableNow=True)
    if every:
        return writer.trigger(processingTime=every)
    return writer


def start(writer: DataStreamWriter, checkpoint: str, every: str | None = None,
          available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Start a configured writer with its checkpoint; a restart with the same
    checkpoint resumes the position and state of the last committed batch."""
    w = with_trigger(writer.option("checkpointLocation", checkpoint), every, available_now)
    if name:
        w = w.queryName(name)
    return w.start()


def per_batch(stream: DataFrame, handle: Callable[[DataFrame, int], None], output_mode: str = "append",
              skip_empty: bool = False) -> DataStreamWriter:
    """Process each micro-batch as a batch table with ``handle(df, batch_id)``.

    Batch operators inside ``handle`` see only that batch, so counts reset
    every batch. ``foreachBatch`` is at-least-once: ``handle`` must make a
    replayed batch id overwrite its own earlier output. ``skip_empty`` costs
    one extra (short) job per batch.
    """
    def run(df: DataFrame, batch_id: int) -> None:
        if skip_empty and df.isEmpty():
            return
        handle(df, batch_id)

    return stream.writeStream.outputMode(output_mode).foreachBatch(run)


def console(stream: DataFrame, n: int = 10, output_mode: str = "append") -> DataStreamWriter:
    """Print the first ``n`` rows of every batch."""
    return stream.writeStream.outputMode(output_mode).format("console").option("numRows", n).option("truncate", False)


def with_metrics(handle: Callable[[DataFrame, int], None], path: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that also stores each batch's input rows and processing
    time, as partition ``batch_id=N`` of the table at ``path``.

    The count and the time are stored by one short job, which reads the batch
    again. A replayed batch overwrites its own row.
    """
    def run(df: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        handle(df, batch_id)
        spent = F.lit(int(1000 * (time.monotonic() - began))).cast("bigint")
        write_batch_deltas(df.agg(F.count(F.lit(1)).alias("input_rows")).withColumn("processing_ms", spent), path, batch_id)

    return run


def batch_metrics(spark: SparkSession, path: str) -> DataFrame:
    """One row per finished micro-batch, as stored by :func:`with_metrics`:
    ``batch_id``, ``input_rows``, ``processing_ms``."""
    stored = spark.read.schema("input_rows BIGINT, processing_ms BIGINT, batch_id BIGINT").parquet(path)
    return stored.select("batch_id", "input_rows", "processing_ms")


def received_positions(spark: SparkSession, path: str, topics: bool = False) -> BatchTable:
    """What a stream has received, as ranges of offsets in a table at ``path``."""
    key = _partition_key(topics)
    schema = ("topic string, " if topics else "") + "msg_partition int, first_offset long, last_offset long"
    return BatchTable(spark, path, schema, lambda ranges: merged_ranges(ranges, key))


def _partition_key(topics: bool) -> list[str]:
    return ["topic", "msg_partition"] if topics else ["msg_partition"]


def once_per_record(handle: Callable[[DataFrame, int], None], path: str, topics: bool = False, compact_every: int = 20,
                    parse: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> Callable[[DataFrame, int], None]:
    """A batch handler that gets each record of a feed once, however often and late it is delivered.

    What has been received is kept at ``path`` as ranges of offsets, which grow
    with the gaps in a feed, not with its records. A replayed batch compares
    itself with what came before it, so ``handle`` gets the same rows again.
    Costly columns belong in ``parse``, not in the stream: noting the offsets of a
    batch reads it a second time, without them.
    """
    key = _partition_key(topics)

    def run(batch: DataFrame, batch_id: int) -> None:
        seen = received_positions(batch.sparkSession, path, topics)
        handle(unseen_records(parse(batch), seen.read(before=batch_id), key), batch_id)
        seen.write(received_ranges(batch, key), batch_id)
        if batch_id % compact_every == compact_every - 1:
            seen.compact(batch_id - 1)

    return run


def start_positions(feed: DataFrame, path: str, checkpoint: str, topics: bool = False, available_now: bool = False,
                    every: str | None = None) -> StreamingQuery:
    """Only note which offsets arrive, in the table of :func:`received_positions` at ``path``."""
    narrow = feed.select(*_partition_key(topics), "msg_offset")
    return start(per_batch(narrow, once_per_record(lambda batch, batch_id: None, path, topics)), checkpoint, every, available_now)


def forget_last_commit(spark: SparkSession, checkpoint: str) -> None:
    """Make a stopped query run its last batch again, as after a crash at its end."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    commits = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().isdigit()]
    if commits:
        fs.delete(max(commits, key=lambda p: int(p.getName())), False)

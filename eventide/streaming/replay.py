"""Landed tables as streams.

A stream reads files that arrive in a folder. These functions write a table out
as such files, in batches: a feed by intervals of message time, text and point
lines file by file. Modification times put the files in order, so a file stream
takes them up batch by batch. All file work goes through Hadoop's file systems.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.files import stream_table

_LANDED = "batch"
#: A busy interval has a file for so many records, up to a few files for each core.
FILE_RECORDS = 25_000


def _files(spark: SparkSession, pattern: str) -> tuple:
    """The file system of a path pattern, and the matching data files in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath() for f in fs.globStatus(path) or []]
    return fs, sorted((p for p in found if not p.getName().startswith(("_", "."))), key=lambda p: p.toString())


def intervals(feed: DataFrame, width: str = "1 day") -> dict:
    """Starts of the intervals of message time that hold any record, in order (as many as there will be batches), with their records."""
    start = F.window("msg_time", width)["start"].alias("start")
    return {r.start: r.records for r in feed.groupBy(start).agg(F.count("*").alias("records")).orderBy("start").collect()}


class Replay:
    """A feed that arrives in ``folder``, one batch for each interval of message time.

    Every batch has ``spread`` files, by a hash of the offset, so that a busy interval
    is written and read by several tasks; by default, as many as the busiest one needs.
    An empty feed arrives as one empty batch.
    """

    def __init__(self, feed: DataFrame, folder: str, width: str = "1 day", spread: int | None = None):
        records = intervals(feed, width)
        needed = -(-max(records.values(), default=0) // FILE_RECORDS)
        self.spread = spread or max(2, min(needed, 3 * feed.sparkSession.sparkContext.defaultParallelism))
        self.feed, self.folder, self.width = feed, folder.rstrip("/"), width
        self.starts = list(records)
        self.landed = 0
        self.empty = None
        self.began = time.time() - 100_000

    def land(self, until: int | None = None) -> None:
        """Let the next batches arrive: all, or those before number ``until``."""
        spark = self.feed.sparkSession
        last = len(self.starts) if until is None else min(until, len(self.starts))
        if not self.starts and not self.landed:
            last = 1
        slot = F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(self.spread)).cast("int")
        number = F.array_position(F.array(*[F.lit(s) for s in self.starts]), F.window("msg_time", self.width)["start"]) - 1
        if self.starts:
            rows = self.feed.withColumn(_LANDED, number.cast("int")).withColumn("slot", slot)
            rows.where(F.col(_LANDED).between(self.landed, last - 1)).repartition(
                max(1, last - self.landed) * self.spread, _LANDED, "slot").write.mode(
                "append").partitionBy(_LANDED, "slot").parquet(self.folder)
        self._complete(spark, range(self.landed, last))
        self.landed = last

    def _complete(self, spark: SparkSession, batches: Iterable[int]) -> None:
        """Give every batch all its files, empty ones where no record fell, and their times."""
        for number in batches:
            fs, landed = _files(spark, f"{self.folder}/{_LANDED}={number}/*/*")
            by_slot = defaultdict(list)
            for file in landed:
                by_slot[file.getParent().getName()].append(file)
            for slot in range(self.spread):
                name = f"{self.folder}/{_LANDED}={number}/slot={slot}"
                files = by_slot[f"slot={slot}"]
                if not files:
                    if self.empty is None:
                        self.feed.limit(0).coalesce(1).write.parquet(f"{self.folder}-empty")
                        self.empty = _files(spark, f"{self.folder}-empty/*")[1][0]
                    target = spark._jvm.org.apache.hadoop.fs.Path(f"{name}/empty.parquet")
                    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
                        fs, self.empty, fs, target, False, spark._jsc.hadoopConfiguration())
                    files = [target]
                for file in files:
                    fs.setTimes(file, int(1000 * (self.began + number)), -1)

    def stream(self) -> DataFrame:
        """The batches landed so far, and those to come, as a stream."""
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.feed.schema.fields)
        return stream_table(self.feed.sparkSession, f"{self.folder}/*/*", schema, self.spread)


def land_files(lines: DataFrame, folder: str, text: bool = False) -> int:
    """Write lines back as one file for each ``file_name``, in one Spark job; returns the number of files.

    Text files go to ``folder/<file_name>`` with their arrival time (``file_time``).
    Others keep all columns, as Parquet files in ``folder/<number>`` in order of names.
    """
    spark = lines.sparkSession
    order = ["file_time", "file_name"] if text else ["file_name"]
    arrived = lines.select(*order).distinct().orderBy(*order).collect()
    grouped = f"{folder.rstrip('/')}-by-name"
    rows = lines.withColumn("of", F.col("file_name")).repartition("of").sortWithinPartitions("of", "line_no")
    if text:
        rows.select("of", "value").write.partitionBy("of").text(grouped)
    else:
        rows.write.partitionBy("of").parquet(grouped)
    began = time.time() - 100_000
    escaped = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    fs, written = _files(spark, f"{grouped}/*/*")
    parts = defaultdict(list)
    for file in written:
        parts[file.getParent().getName()].append(file)

    targets = [f"{folder}/{row.file_name}" if text else f"{folder}/{number:08d}/lines.parquet" for number, row in enumerate(arrived)]
    for parent in {target.rpartition("/")[0] for target in targets}:
        fs.mkdirs(spark._jvm.org.apache.hadoop.fs.Path(parent))

    def place(number: int) -> None:
        row = arrived[number]
        files = parts[f"of={escaped(row.file_name)}"]
        if len(files) != 1:
            raise ValueError(f"{row.file_name} was written as {len(files)} files")
        target = spark._jvm.org.apache.hadoop.fs.Path(targets[number])
        fs.rename(files[0], target)
        fs.setTimes(target, int(1000 * (row.file_time.timestamp() if text else began + number)), -1)

    with ThreadPoolExecutor(16) as pool:  # a file takes several calls to the file system, and most of them wait
        list(pool.map(place, range(len(arrived))))
    if not arrived:
        (rows.select("value").write.text if text else rows.drop("of").coalesce(1).write.parquet)(f"{folder}/none/none")
    return len(arrived)

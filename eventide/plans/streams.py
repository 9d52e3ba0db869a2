"""Streaming jobs run end to end over landed tables.

Each job lets a table arrive in a fresh scratch folder (see
:mod:`eventide.streaming.replay`), runs the streaming job until its input is
exhausted, and returns what the job's sink wrote. Jobs named ``..._restart`` stop
after three batches, and go on from the checkpoint when the rest has arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.positions import missing_offsets
from eventide.plans import table
from eventide.plans.clustering import FIXED_CENTRES
from eventide.session import scratch_path
from eventide.sources.files import stream_lines, stream_table
from eventide.streaming import clicks, orders, points, popularity, text
from eventide.streaming.replay import Replay, land_files
from eventide.streaming.runner import batch_metrics, forget_last_commit, received_positions, start_positions

POINT_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"
#: Files that already wait are taken up in so many batches at most, several at a time if need be; each is counted on its own.
BACKLOG_BATCHES = 32
FEEDS = ("behavior_log", "click_log", "order_log", "chat_log")


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Run with one state partition per core: stream state partitions are
    fixed when a checkpoint is created and are not coalesced at run time."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _job(run: Callable[[SparkSession, str, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A job over the landed tables in a folder, with a scratch folder of its own."""
    @wraps(run)
    def job(spark: SparkSession, base: str) -> DataFrame:
        with _state_partitions(spark):
            return run(spark, base, scratch_path(spark, run.__name__))

    del job.__wrapped__  # its signature isn't the job's
    return job


def _run(replay: Replay, start: Callable[[DataFrame], object], stop_after: int | None = None,
         after_stop: Callable[[], None] = lambda: None) -> None:
    """Run the queries that ``start`` makes over all batches, with a stop in between if asked to."""
    for until in ([] if stop_after is None else [stop_after]) + [None]:
        replay.land(until)
        started = start(replay.stream())
        for query in started if isinstance(started, tuple) else (started,):
            query.awaitTermination()
        if until is not None:
            after_stop()


def _leaderboard(spark: SparkSession, base: str, root: str, stop_after: int | None = None) -> str:
    seed = table(spark, base, "page_seed")
    _run(Replay(table(spark, base, "behavior_log"), f"{root}/feed"), lambda feed: (
        popularity.start_leaderboard(feed, seed, f"{root}/board", f"{root}/ck", available_now=True),
        popularity.start_rejects(feed, f"{root}/rejects", f"{root}/ck-rejects", available_now=True)), stop_after)
    return f"{root}/board"


@_job
def page_popularity_top10(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The ten most popular pages after the last batch."""
    return popularity.latest_leaderboard(spark, _leaderboard(spark, base, root))


@_job
def page_popularity_restart(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The same, with a stop and a restart."""
    return popularity.latest_leaderboard(spark, _leaderboard(spark, base, root, 3))


@_job
def page_leaderboard_history(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The ten most popular pages after each batch."""
    return popularity.read_leaderboards(spark, _leaderboard(spark, base, root))


@_job
def page_running_totals(spark: SparkSession, base: str, root: str) -> DataFrame:
    """All-time popularity of every page, updated by each batch."""
    _run(Replay(table(spark, base, "behavior_log"), f"{root}/feed"), lambda feed: popularity.start_running_totals(
        feed, f"{root}/totals", f"{root}/ck", available_now=True))
    return popularity.read_running_totals(spark, f"{root}/totals")


@_job
def page_popularity_event_windows(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Popularity per page in ten-minute windows that close by a watermark."""
    _run(Replay(table(spark, base, "behavior_log"), f"{root}/feed"), lambda feed: popularity.start_event_windows(
        feed, f"{root}/windows", f"{root}/ck", available_now=True))
    return spark.read.parquet(f"{root}/windows")


def _counters(spark: SparkSession, base: str, root: str, stop_after: int | None = None) -> Replay:
    replay = Replay(table(spark, base, "click_log"), f"{root}/feed")
    _run(replay, lambda feed: clicks.start_click_counters(
        feed, f"{root}/deltas", f"{root}/ck", available_now=True, rejects=f"{root}/rejects"),
        stop_after, lambda: forget_last_commit(spark, f"{root}/ck"))
    return replay


@_job
def user_click_counters(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Clicks per user, added up batch by batch."""
    _counters(spark, base, root)
    return clicks.read_counters(spark, f"{root}/deltas")


@_job
def user_click_counters_restart(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The same, with a stop, a restart and a batch that runs twice."""
    _counters(spark, base, root, 3)
    return clicks.read_counters(spark, f"{root}/deltas")


@_job
def click_batch_deltas(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Clicks per user and batch, as the counters store them."""
    _counters(spark, base, root)
    return clicks.read_deltas(spark, f"{root}/deltas")


@_job
def click_counter_compaction(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The stored counters once all batches but the last are merged into a snapshot."""
    days = [F.lit(s).cast("date") for s in _counters(spark, base, root).starts] or [F.lit(None).cast("date")]
    counters = clicks.click_counters(spark, f"{root}/deltas")
    counters.compact(len(days) - 2)
    return counters.parts().select("uid", "merged", F.get(F.array(*days), F.col("batch_id").cast("int")).alias("through_day"), "clicks")


@_job
def click_windows_watermarked(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Clicks per user and minute in windows that close by a watermark."""
    _run(Replay(table(spark, base, "click_log"), f"{root}/feed"), lambda feed: clicks.start_click_windows(
        feed, f"{root}/windows", f"{root}/ck", available_now=True))
    return spark.read.parquet(f"{root}/windows")


@_job
def click_windows_watermarked_exact(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Clicks per user and minute over batches of six hours; a click is late once its window is."""
    _run(Replay(table(spark, base, "click_log"), f"{root}/feed", "6 hours"), lambda feed: clicks.start_closing_windows(
        feed, f"{root}/windows", f"{root}/ck", available_now=True))
    return spark.read.parquet(f"{root}/windows")


@_job
def click_visits_watermarked(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Visits of each user over batches of six hours, each written when it closes."""
    _run(Replay(table(spark, base, "click_log"), f"{root}/feed", "6 hours"), lambda feed: clicks.start_visits(
        feed, f"{root}/visits", f"{root}/ck", available_now=True))
    return spark.read.parquet(f"{root}/visits")


def _audit(spark: SparkSession, base: str, root: str, stop_after: int | None = None) -> str:
    stored = orders.folder_table(f"{root}/compute")
    _run(Replay(table(spark, base, "order_log"), f"{root}/feed"), lambda feed: (
        orders.start_formula_audit(feed, stored, f"{root}/ck", available_now=True),
        orders.start_order_rejects(feed, f"{root}/rejects", f"{root}/ck-rejects", available_now=True)), stop_after)
    return f"{root}/compute"


@_job
def order_formula_audit(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The formula's result for each order record, appended batch by batch."""
    return orders.read_folder_table(spark, _audit(spark, base, root))


@_job
def order_formula_restart(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The same with its batches, with a stop and a restart."""
    return spark.read.parquet(_audit(spark, base, root, 3)).select("batch_id", "ftime", "serialNo", "express", "result")


@_job
def order_batch_log(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Valid order records of each day's batch with the running total; one batch runs twice."""
    _run(Replay(table(spark, base, "order_log"), f"{root}/feed"), lambda feed: orders.start_batch_log(
        feed, f"{root}/log", f"{root}/ck", available_now=True), 3, lambda: forget_last_commit(spark, f"{root}/ck"))
    return orders.batch_log(spark, f"{root}/log").read()


@_job
def current_payment_orders(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The current state of every payment order, kept up to date by each batch."""
    _run(Replay(table(spark, base, "order_log"), f"{root}/feed"), lambda feed: orders.start_current_orders(
        feed, f"{root}/orders", f"{root}/ck", available_now=True), 3)
    return orders.current_orders(spark, f"{root}/orders").read().drop("msg_time")


@_job
def feed_offset_gaps(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Offsets that never arrived, in each partition of the four feeds."""
    found = []
    for name in FEEDS:
        topics = name == "chat_log"
        _run(Replay(table(spark, base, name), f"{root}/{name}"), lambda feed: start_positions(
            feed, f"{root}/{name}-received", f"{root}/{name}-ck", topics, available_now=True))
        received = received_positions(spark, f"{root}/{name}-received", topics).read()
        gaps = missing_offsets(received, ["topic", "msg_partition"] if topics else ["msg_partition"])
        topic = F.col("topic") if topics else F.lit(None).cast("string")
        found.append(gaps.select(F.lit(name).alias("feed"), topic.alias("topic"), "msg_partition",
                                 "first_missing", "last_missing", "missing"))
    return reduce(DataFrame.unionByName, found)


def _file_counts(spark: SparkSession, base: str, root: str, metrics: str | None = None) -> str:
    waiting = land_files(table(spark, base, "text_files"), f"{root}/files", text=True)
    # Folders are listed much faster than as many files.
    lines = stream_lines(spark, f"{root}/files/*/*", max(1, -(-waiting // BACKLOG_BATCHES)), root=f"{root}/files")
    text.start_file_word_counts(lines, f"{root}/counts", f"{root}/ck", available_now=True, metrics=metrics).awaitTermination()
    return f"{root}/counts"


@_job
def file_word_counts(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Token counts of each arriving file."""
    return spark.read.parquet(_file_counts(spark, base, root)).select("file_name", "word", "count")


@_job
def stream_batch_metrics(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Lines and processing time of each batch of the file word count."""
    _file_counts(spark, base, root, metrics=f"{root}/metrics")
    return batch_metrics(spark, f"{root}/metrics")


@_job
def topic_word_counts(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Token counts of the chat messages, added up over batches."""
    _run(Replay(table(spark, base, "chat_log"), f"{root}/feed"), lambda feed: text.start_topic_word_counts(
        feed, f"{root}/counts", f"{root}/ck", available_now=True))
    return text.summed_counts(spark, f"{root}/counts")


def _relay(spark: SparkSession, base: str, root: str) -> str:
    target = f"{root}/topics/chat_relayed"
    _run(Replay(table(spark, base, "chat_log"), f"{root}/feed"), lambda feed: text.start_relay(
        feed, "chat_in", "chat_relayed", f"{root}/ck", folder=target, available_now=True))
    return target


@_job
def message_relay(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Every message of a chat topic, tagged and published to another."""
    return spark.read.parquet(_relay(spark, base, root)).select("msg_partition", "msg_offset", "value")


@_job
def relay_batch_counts(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Messages relayed in each batch."""
    return text.relayed_per_batch(spark, _relay(spark, base, root))


def _point_lines(spark: SparkSession, base: str, root: str) -> DataFrame:
    land_files(table(spark, base, "point_lines"), f"{root}/files")
    return stream_table(spark, f"{root}/files/*", POINT_SCHEMA)


@_job
def streaming_point_assignment(spark: SparkSession, base: str, root: str) -> DataFrame:
    """The nearer of two fixed centres for each arriving point."""
    started = points.start_point_assignment(_point_lines(spark, base, root), FIXED_CENTRES, f"{root}/assigned",
                                            f"{root}/rejects", f"{root}/ck", available_now=True)
    for query in started:
        query.awaitTermination()
    return spark.read.parquet(f"{root}/assigned").select("file_name", "line_no", "cluster")


@_job
def streaming_kmeans_centres(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Two centres that follow the arriving point files, after each file."""
    points.start_moving_centres(_point_lines(spark, base, root), FIXED_CENTRES, f"{root}/centres", f"{root}/ck",
                                available_now=True).awaitTermination()
    return points.moving_centres(spark, f"{root}/centres").read()

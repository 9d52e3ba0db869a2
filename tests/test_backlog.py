"""Streams that start with much waiting input. All rows are made up."""

import datetime as dt

from eventide.plans import streams
from eventide.sources.feeds import FEED_SCHEMA
from eventide.streaming import replay

T0 = dt.datetime(2026, 3, 1)


def test_busy_intervals_arrive_in_more_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(replay, "FILE_RECORDS", 10)
    rows = [(0, n, None, str(n), T0 + dt.timedelta(days=n // 50)) for n in range(60)]
    feed = replay.Replay(spark.createDataFrame(rows, FEED_SCHEMA), f"{scratch}/feed")
    feed.land()
    assert feed.spread == 5 and len(feed.starts) == 2
    landed = spark.read.parquet(f"{scratch}/feed")
    assert len(landed.where("batch = 0").inputFiles()) >= 5
    assert sorted((r.batch, r.msg_offset) for r in landed.collect()) == [(n // 50, n) for n in range(60)]


def test_waiting_files_share_batches_and_are_counted_apart(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "BACKLOG_BATCHES", 2)
    rows = [(f"in/day/{n}.log", i, "a,b,a", T0 + dt.timedelta(minutes=n)) for n in range(5) for i in range(n + 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, value string, file_time timestamp").write.parquet(
        f"{scratch}/text_files.parquet")
    got = {(r.file_name, r.word): r["count"] for r in streams.file_word_counts(spark, scratch).collect()}
    assert got == {(f"in/day/{n}.log", w): k * (n + 1) for n in range(5) for w, k in (("a", 2), ("b", 1))}
    assert sorted(r.input_rows for r in streams.stream_batch_metrics(spark, scratch).collect()) == [6, 9]


def test_files_without_words_are_measured_too(spark, scratch):
    rows = [("in/day/a.log", 0, ",,", T0), ("in/day/b.log", 0, "a,b", T0 + dt.timedelta(minutes=1))]
    spark.createDataFrame(rows, "file_name string, line_no long, value string, file_time timestamp").write.parquet(
        f"{scratch}/text_files.parquet")
    assert [r.input_rows for r in streams.stream_batch_metrics(spark, scratch).orderBy("batch_id").collect()] == [1, 1]

import datetime as dt
import glob
import os
import time

import pytest

from eventide.sources.feeds import TOPIC_FEED_SCHEMA
from eventide.sources.files import stream_feed, stream_lines, stream_table
from eventide.streaming import points as spoints
from eventide.streaming import text as stext
from eventide.streaming.runner import batch_metrics

T0 = dt.datetime(2026, 3, 1)


def land(spark, folder, index, rows, schema):
    """Write one arriving file with a modification time that orders it."""
    target = os.path.join(folder, f"batch-{index:04d}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(target)
    stamp = time.time() - 1000 + index
    for f in glob.glob(os.path.join(target, "*.parquet")):
        os.utime(f, (stamp, stamp))


def feed_rows(start, values):
    return [(0, start + i, None, v, T0 + dt.timedelta(minutes=start + i)) for i, v in enumerate(values)]


def test_file_word_counts_reset_per_file(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, (name, text) in enumerate([("a.log", "a,b,a\n"), ("b.log", "b,b,c\n,,\n\n")]):
        path = os.path.join(landing, name)
        with open(path, "w") as fh:
            fh.write(text)
        os.utime(path, (time.time() - 100 + i,) * 2)
    out, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    lines = stream_lines(spark, landing, 1, root=scratch)
    measured = os.path.join(scratch, "measured")
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, "1")  # the table holds every batch, however few reports Spark keeps
    try:
        stext.start_file_word_counts(lines, out, ck, available_now=True, metrics=measured).awaitTermination()
    finally:
        spark.conf.unset(kept)
    got = {(r.batch_id, r.file_name, r.word): r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {(0, "landing/a.log", "a"): 2, (0, "landing/a.log", "b"): 1, (1, "landing/b.log", "b"): 2,
                   (1, "landing/b.log", "c"): 1, (1, "landing/b.log", ""): 1}
    metrics = {r.batch_id: r.input_rows for r in batch_metrics(spark, measured).collect()}
    assert metrics == {0: 1, 1: 3}


def test_topic_counts_and_relay(spark, scratch):
    folder = os.path.join(scratch, "feed")
    rows = [("chat_in", 0, 1, None, "message: hi hi", T0), ("chat_alt", 0, 1, None, "Message: x", T0),
            ("chat_in", 0, 2, None, "", T0), ("chat_in", 0, 3, None, None, T0), ("chat_in", 0, 1, None, "message: hi hi", T0)]
    land(spark, folder, 0, rows, TOPIC_FEED_SCHEMA)
    counts, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    feed = stream_feed(spark, folder + "/batch-*", topics=True)
    stext.start_topic_word_counts(feed, counts, ck, available_now=True).awaitTermination()
    got = {r.word: r["count"] for r in stext.summed_counts(spark, counts).collect()}
    assert got == {"hi": 2, "Message:": 1, "x": 1, "": 1}
    with pytest.raises(ValueError):
        stext.start_relay(feed, "chat_in", "chat_in", os.path.join(scratch, "ck2"), folder=scratch)
    relayed = os.path.join(scratch, "relayed")
    stext.start_relay(feed, "chat_in", "chat_out", os.path.join(scratch, "ck3"), folder=relayed,
                      available_now=True).awaitTermination()
    out = sorted((r.msg_offset, r.value) for r in spark.read.parquet(relayed).collect())
    assert out == [(1, "message: hi hi--read"), (2, "--read"), (3, None)]


def test_point_stream(spark, scratch):
    folder = os.path.join(scratch, "points")
    land(spark, folder, 0, [("p.txt", 1, "0 0 0"), ("p.txt", 2, "9 9 9"), ("p.txt", 3, "1,5 2 3")],
         "file_name string, line_no long, value string")
    lines = stream_table(spark, folder + "/batch-*", "file_name string, line_no long, value string")
    out, rej = os.path.join(scratch, "out"), os.path.join(scratch, "rej")
    for q in spoints.start_point_assignment(lines, [[0.5] * 3, [8.0] * 3], out, rej, os.path.join(scratch, "ck"),
                                            available_now=True):
        q.awaitTermination()
    assert sorted((r.line_no, r.cluster) for r in spark.read.parquet(out).collect()) == [(1, 0), (2, 1)]
    assert [r.line_no for r in spark.read.parquet(rej).collect()] == [3]

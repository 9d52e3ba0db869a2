import os
import time

from eventide.sources.files import read_lines, stream_lines
from eventide.sources.sinks import REJECTED, VALID, read_quarantined, write_lines, write_quarantined
from eventide.streaming.runner import console, start


def test_lines_round_trip(spark, scratch):
    lines = ["9 9 9 1", "", "  leading and trailing  ", "你好,Zürich,👍"]
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    out = os.path.join(scratch, "lines")
    write_lines(df, out)
    assert sorted(r.value for r in read_lines(spark, out).collect()) == sorted(lines)


def test_quarantine_split(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, "bad")], "id int, error string")
    out = os.path.join(scratch, "q")
    write_quarantined(df, out)
    assert [r.id for r in read_quarantined(spark, out, VALID, ["id"]).collect()] == [1]
    assert [(r.id, r.error) for r in read_quarantined(spark, out, REJECTED, ["id", "error"]).collect()] == [(2, "bad")]


def test_interval_trigger_and_console(spark, scratch):
    folder = os.path.join(scratch, "lines")
    write_lines(spark.createDataFrame([("a",), ("b",)], "line string"), folder)
    q = start(console(stream_lines(spark, folder), n=3), os.path.join(scratch, "ck"), every="1 second")
    try:
        deadline = time.monotonic() + 60
        while sum(p.numInputRows for p in q.recentProgress) < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
        assert q.isActive and sum(p.numInputRows for p in q.recentProgress) == 2
    finally:
        q.stop()


def test_socket_stream_is_defined_without_connecting(spark):
    from eventide.sources.files import stream_socket

    lines = stream_socket(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["value"]

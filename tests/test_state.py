"""Stored state of streams: batch tables, ranges of offsets, and jobs that build on them. All rows are made up."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventide.operators import clicks as click_ops
from eventide.operators import orders as order_ops
from eventide.sources.batch_table import BatchTable
from eventide.sources.feeds import FEED_SCHEMA
from eventide.sources.files import stream_table
from eventide.streaming import  points
from eventide.streaming.replay import Replay, land_files
from eventide.streaming.runner import forget_last_commit

T0 = dt.datetime(2026, 3, 1)


def sums(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_compaction_and_replays_change_no_total(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", "k string, n long", sums)
    assert table.read().collect() == []
    batch = lambda *rows: spark.createDataFrame(rows, "k string, n long")
    table.write(batch(("a", 1), ("b", 2)), 0)
    table.write(batch(("a", 10)), 1)
    table.write(batch(("c", 0)), 2)
    expected = {"a": 11, "b": 2, "c": 0}
    total = lambda: {r.k: r.n for r in table.read().collect()}
    assert total() == expected and {r.k: r.n for r in table.read(before=1).collect()} == {"a": 1, "b": 2}
    table.compact(1)
    assert total() == expected and {(r.k, r.merged, r.batch_id) for r in table.parts().collect()} == {
        ("a", True, 1), ("b", True, 1), ("c", False, 2)}
    table.write(batch(("a", 10)), 1)  # a merged batch and the last one run again
    table.write(batch(("c", 0)), 2)
    assert total() == expected
    table.compact(2)
    table.write(batch(("d", 5)), 3)
    assert total() == expected | {"d": 5}
    assert sorted(p.rsplit("/", 1)[1] for p in table.superseded()) == ["batch_id=0", "batch_id=1", "batch_id=2", "through=1"]


def test_unfinished_snapshots_are_not_read(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", "k string, n long", sums)
    table.write(spark.createDataFrame([("a", 1)], table.schema), 0)
    spark.createDataFrame([("a", 99)], table.schema).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/through=0")
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def click_feed(spark, rows):
    """Rows of (hour of arrival, user, minute of the event)."""
    value = '{"uid":"%s","event_time":"%d","click_count":1}'
    at = lambda minute: int((T0 + dt.timedelta(minutes=minute)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return spark.createDataFrame([(0, i, None, value % (uid, at(minute)), T0 + dt.timedelta(hours=hour))
                                  for i, (hour, uid, minute) in enumerate(rows)], FEED_SCHEMA)


def slow_visits(rows, gap=30, delay=10):
    """Visits closed by the watermark, batch by batch of six hours."""
    marks, visits, closed, late = [-(10**9)], [], [], -(10**9)
    batches = sorted({hour // 6 for hour, _, _ in rows})
    newest = None
    for number, batch in enumerate(batches):
        mark = max(marks[-1], newest - delay) if newest is not None else marks[-1]
        for hour, uid, minute in rows:
            if hour // 6 != batch:
                continue
            newest = minute if newest is None else max(newest, minute)
            if minute + gap <= late:
                continue
            near = [v for v in visits if v[0] == uid and any(abs(minute - m) <= gap for m in v[1])]
            visits = [v for v in visits if v not in near] + [(uid, sorted([minute, *(m for v in near for m in v[1])]))]
        closed += [v for v in visits if v[1][-1] + gap <= mark]
        visits = [v for v in visits if v[1][-1] + gap > mark]
        late = mark
        marks.append(mark)
    closed += [v for v in visits if v[1][-1] + gap <= newest - delay]
    return sorted((uid, m[0], m[-1], len(m)) for uid, m in closed)


def order(number, hour, text):
    return (0, number, None, text, T0 + dt.timedelta(hours=hour))


def test_centres_follow_shifted_points_over_a_restart(spark, scratch):
    rows = [(f"f{n}", i, f"{base + n} {base + n} {base}") for n in range(4) for i, base in enumerate([0, 0, 9, 9, 9])]
    rows += [("f9", 0, "nothing here")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    land_files(lines, f"{scratch}/files")
    stream = stream_table(spark, f"{scratch}/files/*", "file_name string, line_no long, value string")
    begin = [[0.0, 0.0, 0.0], [9.0, 9.0, 9.0]]
    for _ in range(2):
        points.start_moving_centres(stream, begin, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
        forget_last_commit(spark, f"{scratch}/ck")
    state = {(r.file_name, r.cluster): (r.points, r.weight, r.center) for r in points.moving_centres(spark, f"{scratch}/out").read().collect()}
    weight, centre = 0.0, 0.0
    for n in range(4):
        weight, centre = weight / 2 + 2, (weight / 2 * centre + 2 * n) / (weight / 2 + 2)
        assert state[f"f{n}", 0] == (2, weight, [pytest.approx(centre), pytest.approx(centre), 0.0])
    assert state["f9", 0][:2] == (0, weight / 2) and len(state) == 10


def test_sketches_answer_ranges_and_take_late_clicks(spark, scratch):
    def sketches(day, users):
        rows = [(str(u) if u else "", T0 + dt.timedelta(days=day)) for u in users]
        return click_ops.user_sketches(spark.createDataFrame(rows * 2, "uid string, event_time timestamp"))

    table = BatchTable(spark, f"{scratch}/users", "day date, users binary", click_ops.merged_sketches)
    for batch, (day, users) in enumerate([(0, range(1000)), (3, range(500, 1500)), (9, range(5)), (3, range(1500, 2000))]):
        table.write(sketches(day, users), batch)
    got = {(r.day - T0.date()).days: (r.users_7_days, r.users_to_date) for r in click_ops.active_users(table.read()).collect()}
    assert got == {0: (pytest.approx(1000, rel=0.05),) * 2, 3: (pytest.approx(2000, rel=0.05),) * 2,
                   9: (pytest.approx(1505, rel=0.05), pytest.approx(2000, rel=0.05))}


def test_topic_positions_keep_the_order_of_keys(spark):
    rnd = random.Random(8)
    rows = [(p, 65_000 + o, f"u{rnd.randrange(3000)}", "v") for p in range(3) for o in rnd.sample(range(5000), 2500)]
    got = click_ops.topic_positions(spark.createDataFrame(rows, "msg_partition int, msg_offset long, key string, value string")).collect()
    by_key, places = {}, {}
    for r in sorted(got, key=lambda r: (r.msg_partition, r.msg_offset)):
        by_key.setdefault(r.key, set()).add(r.target_partition)
        mine = places.setdefault((r.key, r.msg_partition), [])
        assert not mine or mine[-1] < r.target_offset
        mine.append(r.target_offset)
    assert all(len(p) == 1 for p in by_key.values()) and len(got) == len(rows)
    for partition in range(8):
        offsets = sorted(r.target_offset for r in got if r.target_partition == partition)
        keys = sum(p == {partition} for p in by_key.values())
        assert offsets == list(range(len(offsets))) and len(by_key) / 16 < keys < len(by_key) / 4


def test_member_ratings_with_ties(spark):
    rows = [(i, T0 + dt.timedelta(hours=i // 3), i % 4, float(i % 7)) for i in range(53)]
    members = spark.createDataFrame(rows, "memberid long, last_order timestamp, orders long, amount double")
    for r in order_ops.rated_members(members).collect():
        for column, rating in ((1, r.recency), (2, r.frequency), (3, r.spend)):
            own = rows[r.memberid][column]
            assert rating == 1 + 5 * sum(x[column] < own for x in rows) // len(rows)
    assert order_ops.rated_members(members.limit(0)).collect() == []

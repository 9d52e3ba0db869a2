"""Reports over several feeds and page segments, on small made-up feeds."""

import datetime as dt

import pytest

from eventide.plans.behavior import page_behavior_segments
from eventide.sources.feeds import FEED_SCHEMA, TOPIC_FEED_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12)


def land(spark, folder, name, rows):
    """Rows of (offset, day, value), each delivered twice."""
    topic = ["chat"] if name == "chat_log" else []
    full = [(*topic, 0, offset, None, value, T0 + dt.timedelta(days=day)) for offset, day, value in rows] * 2
    schema = TOPIC_FEED_SCHEMA if topic else FEED_SCHEMA
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_segments_have_the_means_of_their_pages(spark, scratch):
    rows = [(100 * p + i, 0, f"page{p}|{1 + (p % 2) * 4}|{(p + i) % 3}|1") for p in range(20) for i in range(1 + p % 5)]
    land(spark, scratch, "behavior_log", rows)
    pages = page_behavior_segments(spark, scratch).collect()
    assert len(pages) == 20 and sum(p.events for p in pages) == len(rows)
    for cluster in (0, 1):
        own = [p for p in pages if p.cluster == cluster]
        means = [sum(p.features[i] for p in own) / len(own) for i in range(3)]
        assert own and all(p.center == pytest.approx(means, abs=1e-4) for p in own)
    land(spark, scratch, "behavior_log", [(1, 0, "nothing")])
    assert page_behavior_segments(spark, scratch).collect() == []

"""Invariants over the small tables with nulls, repeated rows and repeated keys."""

import os

import pyarrow.parquet as pq
import pytest

from eventide.plans import behavior


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def distinct_keys(folder, table, key=("msg_partition", "msg_offset")):
    t = pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=list(key)).to_pylist()
    return {tuple(r[k] for k in key) for r in t}


def keys_of(df, key=("msg_partition", "msg_offset")):
    rows = [tuple(r[k] for k in key) for r in df.select(*key).collect()]
    assert len(rows) == len(set(rows)), "a record appears twice"
    return set(rows)


def test_behavior_events_and_rejects_cover_each_record_once(spark, odd):
    good = keys_of(behavior.behavior_events(spark, odd))
    bad = keys_of(behavior.behavior_rejects(spark, odd))
    assert not good & bad and good | bad == distinct_keys(odd, "behavior_log")


def test_page_totals_add_up(spark, odd):
    scores = sum(r.score for r in behavior.behavior_scores(spark, odd).collect())
    seed = pq.read_table(os.path.join(odd, "page_seed.parquet")).to_pylist()
    opening = sum(r["popularity"] or 0.0 for r in seed)
    total = sum(r.popularity for r in behavior.page_totals_with_seed(spark, odd).collect())
    assert total == pytest.approx(scores + opening, rel=1e-9)

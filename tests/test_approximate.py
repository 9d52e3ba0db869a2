"""Approximate and trained results checked against brute force."""

import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from eventide.plans import behavior


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_score_quantiles(spark, base):
    scores = defaultdict(list)
    for r in behavior.behavior_scores(spark, base).select("page_id", "score").collect():
        scores[r.page_id].append(r.score)
    rows = behavior.page_score_quantiles_approx(spark, base).collect()
    assert len(rows) == len(scores)
    for r in rows:
        values = sorted(scores[r.page_id])
        n = len(values)
        assert r.events == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r.page_id, q)

"""Runs of repeated words against a search of every start and period."""

import hashlib
import random

import numpy as np
import pytest

from eventide.llm.periods import described, lyndon_lengths, periodic_runs, runs


def slow_runs(x, least):
    found = set()
    for q in range(1, len(x) // 2 + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.add((i, j + q - i, q))
            i = j + 1
    # The same stretch may also repeat with a multiple of its smallest period.
    smallest = {}
    for start, length, q in found:
        smallest[start, length] = min(q, smallest.get((start, length), q))
    return sorted(((s, n, q) for (s, n), q in smallest.items()), key=lambda r: (r[0], r[2]))


def slow_lyndon(x):
    is_lyndon = lambda w: all(w < w[i:] for i in range(1, len(w)))
    return [max(k for k in range(1, len(x) - i + 1) if is_lyndon(x[i : i + k])) for i in range(len(x))]


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_lyndon_words_and_runs_match_a_plain_search(letters):
    rnd = random.Random(letters)
    for _ in range(150):
        x = [rnd.randrange(letters) for _ in range(rnd.randint(0, 40))]
        if rnd.random() < 0.5:
            x = x[:10] * 3 + x
        assert lyndon_lengths(x) == slow_lyndon(x)
        for least in (2, 5, 12):
            assert runs(np.array(x, np.int64), least) == slow_runs(x, least)


def test_longest_run_ties_and_collapsed_text():
    # Made-up text: two runs of equal length; the first one is reported.
    text = "a b " * 6 + "x y z " + "c " * 12
    row = described(text)
    assert row[:5] == (2, 0, 12, 2, 6000)
    assert row[5] == hashlib.sha256(b"0,12,2\n15,12,1\n").hexdigest()
    assert row[6] == hashlib.sha256(b"a b x y z c").hexdigest()


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "one two", None), (3, "one two", None), (None, "no " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period string")
    got = sorted(map(tuple, periodic_runs(docs).collect()), key=str)
    empty = hashlib.sha256(b"").hexdigest()
    assert [r for r in got if r[0] in (1, 2)] == [(i, 0, None, None, None, None, empty, empty, 0) for i in (1, 2)]
    assert [(r[1], r[-1]) for r in got if r[0] == 3] == [(0, 2), (0, 2)]
    assert [r[1:6] for r in got if r[0] is None] == [(1, 0, 50_000, 1, 50_000_000)]
    assert periodic_runs(docs.limit(0)).collect() == []

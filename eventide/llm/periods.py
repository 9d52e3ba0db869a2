"""Stretches of words that repeat with a period, in single texts.

Such a run ("buy now buy now buy now") has a period q, spans at least two of
them and can't be extended. Every run holds a Lyndon word of length q that is
the longest one at its place, for one of the two orders of the alphabet. So
the longest Lyndon word at each place gives a candidate, and comparing the text
with itself, q words apart, extends it to the run.

The longest Lyndon words come from sorting suffixes into groups, the first
phase of a linear-time suffix sorter, which ends with the lengths wanted.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame

from eventide.llm.bytetext import mix, powers
from eventide.llm.tables import per_text

MIN_LENGTH = 12
SCHEMA = ("n_runs long, start long, length long, period long, exponent_milli long, "
          "runs_sha256 string, collapsed_sha256 string, n_words long")

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)

Run = tuple[int, int, int]


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place, in linear time.

    ``symbols`` are small numbers from 0. Suffixes start in groups by their
    first symbol. From the highest group down, each suffix of a group is appended
    to the nearest one on its left that stands in a lower group; that one
    moves to a group of its own kind, just above its old one.
    """
    n = len(symbols)
    group, top = list(symbols), max(symbols, default=-1)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, s in enumerate(symbols):
        members[s].append(i)
    width = [1] * (top + 1)
    below, above = list(range(-1, top)), list(range(1, top + 2))
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))  # neighbours among suffixes not treated yet
    pulls = [1] * n  # one more than the suffixes of the current group appended here
    longest = [0] * n
    current = top
    while current >= 0:
        own, moved = width[current], []
        for i in members[current]:
            if group[i] != current:
                continue  # moved to a higher group since
            longest[i] = own
            before, after = left[i], right[i]
            if after < n:
                left[after] = before
            if before >= 0:
                right[before] = after
                if pulls[before] == 1 and group[before] != current:
                    moved.append(before)
                pulls[before] += pulls[i]
        members[current] = []
        kinds: dict[tuple[int, int], list[int]] = {}
        for i in moved:
            kinds.setdefault((group[i], pulls[i] - 1), []).append(i)
            pulls[i] = 1
        for (old, times), suffixes in sorted(kinds.items(), reverse=True):
            # The more was appended, the higher the group; each goes right above the old one.
            new, higher = len(width), above[old]
            width.append(width[old] + times * own)
            members.append(suffixes)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for i in suffixes:
                group[i] = new
        current = below[current]
    return longest


class Repeats:
    """How far a sequence agrees with itself from, or before, pairs of places."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        self.sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(mix(symbols.astype(np.uint64) + np.uint64(1)) * powers(_BASE, self.n), out=self.sums[1:])
        self.back = powers(_BACK, self.n + 1)

    def _hash(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]

    def extent(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """Largest number of equal symbols from ``a`` and ``b`` on (or just before them), for a < b."""
        most = self.n - b if forward else a
        found = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            size = found + step
            able = np.flatnonzero(size <= most)
            shift = 0 if forward else size[able]
            same = self._hash(a[able] - shift, size[able]) == self._hash(b[able] - shift, size[able])
            found[able[same]] += step
        return found


def runs(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> list[Run]:
    """All runs (start, length, period) of at least ``min_length`` symbols, by start, then period."""
    found: set[Run] = set()
    for start, end in _repeating(symbols, -(-min_length // 2)):
        part = np.unique(symbols[start:end], return_inverse=True)[1]
        repeats, place = Repeats(part), np.arange(end - start)
        for order in (part, part.max() - part):
            period = np.array(lyndon_lengths(order.tolist()))
            back = repeats.extent(place, place + period, forward=False)
            length = back + period + repeats.extent(place, place + period, forward=True)
            keep = length >= np.maximum(min_length, 2 * period)
            found.update(zip((start + place - back)[keep].tolist(), length[keep].tolist(), period[keep].tolist(), strict=True))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repeating(symbols: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches covered by sequences of ``size`` symbols that occur more than once.

    A run of at least 2 * ``size`` symbols agrees with itself over ``size`` or more,
    one period apart, so it lies within one stretch; the rest of a text needs no search.
    """
    windows = len(symbols) - size + 1
    if windows < 2:
        return []
    key = np.zeros(windows, np.uint64)
    for i in range(size):
        key = key * np.uint64(_BASE) + symbols[i : i + windows].astype(np.uint64)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return []
    starts = np.zeros(len(symbols) + 1, np.int64)
    again = np.zeros(windows, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts[:windows] += again
    starts[size : size + windows] -= again
    inside = np.r_[0, np.cumsum(starts) > 0].astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def described(text: str, min_length: int = MIN_LENGTH) -> tuple:
    """The values of :data:`SCHEMA` for one text."""
    words = text.encode("utf-8", "replace").split()  # at ASCII white space
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found = runs(symbols, min_length) if len(numbers) < len(words) else []
    best = max(found, key=lambda r: (r[1], -r[0], -r[2]), default=None)
    figures = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    if found:
        repeated = np.zeros(len(words) + 1, np.int64)
        for start, length, period in found:
            repeated[start + period] += 1
            repeated[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeated[:-1]) == 0).tolist()]
    listed = "".join("%d,%d,%d\n" % r for r in found)
    return (len(found), *figures, sha256(listed.encode()).hexdigest(), sha256(b" ".join(words)).hexdigest(), len(symbols))


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Runs of repeated words in each text: ``doc_id`` and the columns of :data:`SCHEMA`.

    ``start``, ``length`` and ``period`` count words and describe the longest run
    (the first one, then that of the smallest period, among equals); they are null
    without a run. ``runs_sha256`` covers all runs, ``collapsed_sha256`` the words
    left when each run keeps its first period only, joined by spaces. Null texts
    count as empty, and each row stands for itself, whatever its id. A text is
    read as a whole; its repeating stretches take some 300 bytes for each word.
    """
    return per_text(docs, SCHEMA, lambda texts: [described(t, min_length) for t in texts], "doc_id")

"""Vectorised byte work on Arrow text columns: words, rolling hashes, slices.

Everything here takes whole batches: one pass of NumPy over the joined UTF-8
bytes of many documents replaces a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GAPS = np.zeros(256, bool)
_GAPS[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n (kept between calls)."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and each text's bounds; null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text or one document.

    Rolling hashes take some fifty times the room of the text they cover.
    """
    for batch in batches:
        sizes = np.diff(joined(batch.column(column))[1]) if batch.num_rows else np.zeros(0, np.int64)
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def by_slices(make: Callable[[pa.Array], tuple[np.ndarray, ...]], texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays that ``make`` gives for texts, made slice by slice and put together."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return list(make(texts))
    parts = slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
    return [np.concatenate(arrays) for arrays in zip(*(make(part.column("text")) for part in parts), strict=True)]


def packed(data: bytes, level: int = 1) -> bytes:
    """Compressed bytes after their own length, for columns that are shuffled or checkpointed."""
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def unpacked(data: bytes) -> bytes:
    """Inverse of :func:`packed`."""
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def written(rows: pa.RecordBatch) -> bytes:
    """Rows as packed bytes: compressed together, they take far less room in a shuffle."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema) as stream:
        stream.write_batch(rows)
    return packed(out.getvalue(), level=5)


def rows_of(data: bytes) -> pa.Table:
    """Inverse of :func:`written`."""
    return pa.ipc.open_stream(unpacked(data)).read_all()


class Rolling:
    """Hashes of any byte ranges of one byte array, in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SYMBOLS[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.back = powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal ranges of bytes get equal hashes, wherever they stand."""
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of non-space bytes, and the index of each text's first word."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _GAPS[data]
    inside = ~gap
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (gap[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (gap[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return _LOWER[data]


def ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: each element's run, and its place within the run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def per_range(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are true between each two neighbouring bounds, without a running sum over all of them."""
    pairs = zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    return np.array([np.count_nonzero(marks[a:b]) for a, b in pairs], np.int64)

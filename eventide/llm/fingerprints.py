"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the longest one seen
before plus one character. Texts that compress well together share phrases;
minimum hashes of the phrase set measure that share without keeping the set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from eventide.llm.bytetext import Rolling, joined, mix
from eventide.llm.tables import checkpointed, documents

HASHES = 64
_DRAWN = np.random.default_rng(5).integers(0, 1 << 63, (2, HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.full(HASHES, np.iinfo(np.uint64).max)
_SCHEMA = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def parse(text: str, seen: set[str], rest: str = "") -> tuple[list[str], str]:
    """New phrases of ``text`` after those in ``seen``, which grows; and the unfinished last one."""
    found = []
    for char in text:
        rest += char
        if rest not in seen:
            seen.add(rest)
            found.append(rest)
            rest = ""
    return found, rest


def minimum(phrases: list[str]) -> np.ndarray:
    """For each hash function, the least value over the phrases."""
    least = _NONE
    for at in range(0, len(phrases), 4096):
        data, bounds = joined(pa.array(phrases[at : at + 4096], pa.string()))
        hashes = Rolling(data)(bounds[:-1], bounds[1:])
        least = np.minimum(least, (hashes * _DRAWN[0] + _DRAWN[1]).min(1))
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """16 bits of each minimum."""
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


class Text:
    """A text, parsed to its middle and on to its end."""

    def __init__(self, text: str):
        self.text = text
        self.half = len(text) // 2
        self.seen: set[str] = set()
        head, self.rest = parse(text[: len(text) - self.half], self.seen)
        self.head = minimum(head)
        tail, _ = parse(text[len(text) - self.half :], self.seen.copy(), self.rest)
        self.signature = signature(np.minimum(self.head, minimum(tail)))

    def edited(self, following: str) -> tuple[str, np.ndarray]:
        """This text with its last half replaced by as much of ``following``, and its signature."""
        new = following[: self.half]
        tail, _ = parse(new, self.seen, self.rest)
        return self.text[: len(self.text) - self.half] + new, signature(np.minimum(self.head, minimum(tail)))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases: equal places of two signatures."""
    return float((a == b).mean())


def with_next(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal ``docs`` into ranges of ascending ids, each followed by the first row of the next range.

    Rows of the result: ``range``, ``ahead`` (1 for the borrowed row), ``place``,
    ``doc_id``, ``text``; sorted in that order within tasks. After the last
    range comes the first. A null id comes before all others.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.select(place.alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = max(1, docs.rdd.getNumPartitions() * 2)
    ids = checkpointed(rows.select("place"))
    cuts = np.unique(np.array(ids.approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n), np.float64))

    @F.arrow_udf(IntegerType())
    def range_of(place: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, place.to_numpy().astype(np.float64), "right").astype(np.int32))

    first = {r.range: r.place for r in ids.groupBy(range_of("place").alias("range")).agg(F.min("place").alias("place")).collect()}
    order = sorted(first)  # a row for each range
    before = {first[r]: order[i - 1] for i, r in enumerate(order)}

    @F.arrow_udf(ArrayType(IntegerType()))
    def ranges_of(place: pa.Array) -> pa.Array:
        places = place.to_pylist()
        own = np.searchsorted(cuts, np.array(places, np.float64), "right").tolist()
        return pa.array([[r, before[p]] if p in before else [r] for r, p in zip(own, places, strict=True)], pa.list_(pa.int32()))

    dealt = rows.select(F.posexplode(ranges_of("place")).alias("ahead", "range"), "place", "doc_id", "text")
    return dealt.repartition("range").sortWithinPartitions("range", "ahead", "place", "text")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text, and of the text with its last half taken from the next document.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to the edited
    text's and to the next document's. The next document is that with the next
    higher id (rows of one id go by text); after the last comes the first. Null
    counts as an empty text, which has a fingerprint of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = last_range = last_id = None
        for batch in batches:
            out = []
            for own, ahead, doc_id, text in zip(*(batch.column(c) for c in ("range", "ahead", "doc_id", "text")), strict=True):
                own, ahead = own.as_py(), ahead.as_py()
                if own != last_range:
                    last = None
                elif last is None:
                    continue  # further rows borrowed from the next range
                here = Text(text.as_py())
                if last:
                    edited, changed = last.edited(here.text)
                    out.append((last_id, len(last.text), hashlib.sha256(edited.encode()).hexdigest(),
                                last.signature.tobytes().hex(), changed.tobytes().hex(),
                                likeness(last.signature, changed), likeness(last.signature, here.signature)))
                last, last_range, last_id = None if ahead else here, own, doc_id.as_py()
            columns = [*zip(*out, strict=True)] or [()] * 7
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names = ["doc_id", *(c.split()[0] for c in _SCHEMA.split(", "))]
    return with_next(docs).select("range", "ahead", "doc_id", "text").mapInArrow(run, f"doc_id long, {_SCHEMA}")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return fingerprints(documents(spark, base))

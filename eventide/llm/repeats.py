"""Exact removal of long repeated byte strings with a suffix array that Spark sorts.

Only suffixes at anchors are indexed. The anchor of a string is where the piece
of ``HEAD`` bytes with the least hash begins, so equal strings have equal
anchors, and about three in a hundred positions are anchors. A stretch is the
run of strings that share an anchor.

The array is split by the hash of the suffixes' heads. Only equality of long
strings matters here, so hash order serves as well as alphabetical order.
Stretches that occur whole before are neighbours in it. Where different ones
have a common head, each of their strings is looked up by its own hash, so a
phrase that stands in most documents doesn't bring them together in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytetext import Rolling, joined, mix, per_range, ranges, slices
from eventide.llm.tables import checkpointed, documents

HEAD = 32


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the least hash in every window of consecutive positions, leftmost of equals."""
    n = len(hashes)
    key = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    full = np.full(-(-n // window) * window, np.iinfo(np.uint64).max)
    full[:n] = key
    rows = full.reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - window + 1
    return (np.minimum(behind[:count], ahead[window - 1 : window - 1 + count]) & np.uint64((1 << 32) - 1)).astype(np.int64)


def stretches(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """All strings of ``length`` bytes, as stretches: text, first start, number of starts, and hashes."""
    data, bounds = joined(texts)
    keys = ("text", "start", "count", "head", "body")
    if len(data) < length:
        return {k: np.zeros(0, np.uint64 if k in ("head", "body") else np.int64) for k in keys}
    rolling = Rolling(data)
    at = np.arange(len(data) - HEAD + 1)
    anchor = _anchors(rolling(at, at + HEAD), length - HEAD + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= bounds[text + 1]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(first)
    count = np.diff(np.r_[np.cumsum(whole)[start] - 1, whole.sum()])
    place = anchor[start]
    body = rolling(start, start + count - 1 + length) ^ mix((place - start).astype(np.uint64))
    return {"text": text[start], "start": start - bounds[text[start]], "count": count,
            "head": rolling(place, place + HEAD), "body": body}


_SUFFIX = np.dtype([("head", "i8"), ("body", "i8"), ("doc", "i8"), ("version", "i8"), ("start", "i4"), ("count", "i4")])
_KEY = ["doc", "version", "start", "count"]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one shard of the suffix array: stretches that came before, and those that may do so in part.

    The latter are stretches whose head also begins another, different one. Only
    the last new stretch is held, so a head may begin any number of them.
    """

    def rows(found: np.ndarray, whole: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), whole)), *(pa.array(found[k]) for k in _KEY)], ["whole", *_KEY])

    last, tied = np.zeros(0, _SUFFIX), False
    for batch in batches:
        if not batch.num_rows:
            continue
        suffixes = np.zeros(batch.num_rows + len(last), _SUFFIX)
        suffixes[: len(last)] = last
        for name in _SUFFIX.names:
            suffixes[name][len(last) :] = batch.column(name).to_numpy()
        old = np.r_[False, (suffixes["head"][1:] == suffixes["head"][:-1]) & (suffixes["body"][1:] == suffixes["body"][:-1])]
        yield rows(suffixes[old], True)
        new = suffixes[~old]
        same = new["head"][1:] == new["head"][:-1]
        branching = np.r_[tied, same] | np.r_[same, False]
        yield rows(new[:-1][branching[:-1]], False)
        last, tied = new[-1:], bool(np.r_[tied, same][-1])
    if tied:
        yield rows(last, False)


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string of the given stretches, by its own hash."""
    for part in slices(batches, "bytes"):
        data, bounds = joined(part.column("bytes"))
        row, step = ranges(part.column("count").to_numpy())
        starts = bounds[row] + step
        string = Rolling(data)(starts, starts + length).view(np.int64)
        start = (part.column("start").to_numpy()[row] + step).astype(np.int32)
        own = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(string), part.column("doc").take(own), part.column("version").take(own), pa.array(start)],
            ["string", *_KEY[:3]])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of strings sorted by hash, then in order of documents: all but the first of each."""
    last = np.zeros(0, np.int64)
    for batch in batches:
        string = np.r_[last, batch.column("string").to_numpy()]
        old = np.r_[np.zeros(1 - len(last), bool), string[1:] == string[:-1]][: batch.num_rows]
        last = string[-1:]
        found = batch.select(_KEY[:3]).filter(pa.array(old))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(np.ones(found.num_rows, np.int32))], _KEY)


def _placed(texts: pa.Table, found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Joined bytes and bounds of a chunk's texts; the text of each found row, and where its stretch begins."""
    data, bounds = joined(texts["text"])
    versions, wanted = (mix(t["doc"].to_numpy().astype(np.uint64)) ^ t["version"].to_numpy().astype(np.uint64) for t in (texts, found))
    order = np.argsort(versions)
    text = order[np.searchsorted(versions, wanted, sorter=order)] if len(order) else np.zeros(0, np.int64)
    return data, bounds, text, bounds[text] + found["start"].to_numpy()


def _covered(bounds: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes lie in any range from ``start`` to ``end``; and of each text, how many bytes and how many runs of them.

    The arrays are as long as a chunk's texts, so none is wider than it must be.
    """
    change = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    gone = np.cumsum(change, dtype=change.dtype, out=change)[:-1] > 0
    del change
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    inner = bounds[:-1][np.diff(bounds) > 0]
    opens[inner] = gone[inner]
    return gone, per_range(gone, bounds), per_range(opens, bounds)


def _versions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``version`` 0 wherever all rows of a ``doc`` have the same one.

    So it costs next to nothing in the tables of suffixes and strings.
    """
    several = docs.groupBy("doc").agg(F.min("version").alias("a"), F.max("version").alias("b")).where("a <> b")
    marked = checkpointed(several.select("doc", F.lit(True).alias("several")))
    version = F.when(F.col("several"), F.col("version")).otherwise(F.lit(0).cast("long"))
    return docs.join(marked, "doc", "left").withColumn("version", version).drop("several")


def _distinct(docs: DataFrame) -> DataFrame:
    """Rows that repeat both ``doc`` and ``version`` as one, with their number in ``copies``; only texts of such rows are shuffled."""
    copied = checkpointed(docs.groupBy("doc", "version").agg(F.count("*").alias("copies")).where("copies > 1"))
    single = docs.join(copied, ["doc", "version"], "left_anti").withColumn("copies", F.lit(1).cast("long"))
    merged = docs.join(copied, ["doc", "version"]).groupBy("doc_id", "doc", "version", "copies").agg(F.first("text").alias("text"))
    return single.unionByName(merged)


def remove_repeats(docs: DataFrame, length: int = 100, chunk_bytes: int = 6 << 20) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a text with a smaller ``doc_id``, or further left in the
    same text. Strings are judged on the texts as given. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes
    left. A null text counts as empty, a null id comes before all others. Texts
    that share an id go in a fixed order; rows that repeat both id and text
    are one text and all get its result.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64("doc_id", text).alias("version"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    chunk = F.pmod(F.xxhash64("doc", "version"), F.lit(chunks)).cast("int")
    docs = _distinct(_versions(docs)).withColumn("chunk", chunk)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = stretches(part.column("text"), length)
            own = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["head"].view(np.int64)), pa.array(found["body"].view(np.int64)),
                 *(part.column(k).take(own) for k in _KEY[:2]),
                 pa.array(found["start"].astype(np.int32)), pa.array(found["count"].astype(np.int32))], _SUFFIX.names)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        data, _, _, start = _placed(texts, found)
        end = start + found["count"].to_numpy() - 1 + length
        pieces = [data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        return found.select(_KEY).append_column("bytes", pa.array(pieces, pa.binary()))

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        data, bounds, _, start = _placed(texts, found)
        gone, removed, spans = _covered(bounds, start, start + found["count"].to_numpy() - 1 + length)
        before = np.r_[0, np.cumsum(removed)]
        left = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds - before), pa.py_buffer(data[~gone])])
        return pa.table({"doc_id": texts["doc_id"], "copies": texts["copies"], "n_bytes": np.diff(bounds), "n_removed": removed,
                         "n_spans": spans, "kept": left.cast(pa.binary())})

    place = "doc long, version long, start int, count int"
    indexed = docs.select("text", *_KEY[:2]).mapInArrow(suffixes, f"head long, body long, {place}")
    shards = indexed.repartition(4 * chunks, "head").sortWithinPartitions("head", "body", "doc", "version", "start")
    found = checkpointed(shards.mapInArrow(_index, f"whole boolean, {place}"))
    texts = docs.groupBy("chunk")
    pieces = texts.cogroup(found.where("not whole").groupBy(chunk.alias("chunk"))).applyInArrow(cut, f"{place}, bytes binary")
    strings = pieces.mapInArrow(lambda batches: _strings(batches, length), "string long, doc long, version long, start int")
    strings = strings.repartition(4 * chunks, "string").sortWithinPartitions("string", "doc", "version", "start")
    runs = found.where("whole").select(*_KEY).unionByName(strings.mapInArrow(_repeated, place))
    result = "doc_id long, copies long, n_bytes long, n_removed long, n_spans long, kept binary"
    left = texts.cogroup(runs.groupBy(chunk.alias("chunk"))).applyInArrow(remove, result)
    return left.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copy", "copies")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier, as counts and a digest."""
    left = remove_repeats(documents(spark, base))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Near-duplicate texts: an exact similarity join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. With all shingles in one order, rare ones first, linked sets must
share at least one element of their prefixes, and at least m of prefixes m - 1
longer. Short prefixes bring texts together in neighbourhoods. There, each text
picks the prefix length at which looking up and checking candidates costs least,
and only candidates with that many shared elements are compared in full.

Equal sets are one node from the start. Each set first meets the least one that
shares an element with it, which links most of a family of near copies at the
cost of one comparison each. Only elements held by sets of different components
bring texts together after that, so large families cost no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bytetext import Rolling, by_slices, joined, lower, mix, packed, ranges, unpacked, words
from eventide.llm.components import components
from eventide.llm.likelihood import by_bytes, from_bytes
from eventide.llm.tables import checkpointed, documents

SHINGLE = 5
BLOCK = 512
_KEPT = ~np.uint64(255)  # 56 bits tell shingles apart where they are counted


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Distinct shingles of all texts in a row, sorted within each, and how many each has.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    return by_slices(_shingles, texts)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = joined(texts)
    data = lower(data)
    starts, ends, first = words(data, bounds)
    hashes, count = Rolling(data)(starts, ends), np.diff(first)
    text, place = ranges(np.where(count >= SHINGLE, count - SHINGLE + 1, count > 0))
    start, size = first[:-1][text] + place, np.minimum(count, SHINGLE)[text]
    found = size.astype(np.uint64)
    for i in range(SHINGLE):
        more = i < size
        found[more] = mix(found[more] ^ np.uint64(i + 1)) + hashes[start[more] + i]
    found = mix(found)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[keep], np.bincount(text[keep], minlength=len(count))


def node_of(found: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets get equal ones."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(found ^ np.uint64(0xA5A5)), dtype=np.uint64)]
    ends = np.cumsum(count)
    return mix((sums[ends] - sums[ends - count]) + count.astype(np.uint64)).view(np.int64)


def prefix_length(count: np.ndarray, percent: int) -> np.ndarray:
    """Length of the prefixes in which sets at least ``percent`` similar share an element."""
    return count - -(-count * percent // 100) + 1


def prefixes(docs: DataFrame, percent: int, chunk_bytes: int = 4 << 20) -> DataFrame:
    """Of every text: ``doc_id``, ``n_shingles``, ``node``, and the part of its prefix that other texts hold too.

    Chunks of documents ask how many texts hold each of their shingles and get
    the counts back in the order asked. So the order of shingles rests on the
    whole corpus, and no task needs a list of them all.
    A chunk asks only where it has shingles, so there are never more requests than those.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    texts = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")).groupBy("chunk")

    asked_schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("shingles", pa.binary()), ("times", pa.binary())])

    def ask(rows: pa.Table) -> pa.Table:
        found, times = np.unique(shingles(rows["text"])[0] & _KEPT, return_counts=True)
        bucket, at = np.unique((found >> np.uint64(32)) * np.uint64(chunks) >> np.uint64(32), return_index=True)
        at = at[1:]
        if not len(bucket):
            return pa.table({"bucket": [], "chunk": [], "shingles": [], "times": []}, asked_schema)
        return pa.table({
            "bucket": pa.array(bucket.astype(np.int32)), "chunk": pa.array([rows["chunk"][0].as_py()] * len(bucket), pa.int32()),
            "shingles": pa.array([by_bytes(np.diff(f, prepend=np.uint64(0))) for f in np.split(found, at)], pa.binary()),
            "times": pa.array([packed(t.astype(np.int32).tobytes()) for t in np.split(times, at)], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        found = [np.cumsum(from_bytes(s.as_py(), np.uint64), dtype=np.uint64) for s in asked["shingles"]]
        times = np.concatenate([np.frombuffer(unpacked(t.as_py()), np.int32) for t in asked["times"]])
        _, at = np.unique(np.concatenate(found), return_inverse=True)
        total = np.minimum(np.bincount(at, times), np.iinfo(np.int32).max).astype(np.int32)[at]  # beyond that, all are frequent
        parts = np.split(total, np.cumsum([len(f) for f in found])[:-1])
        return pa.table({"bucket": asked["bucket"], "chunk": asked["chunk"],
                         "times": pa.array([packed(t.tobytes()) for t in parts], pa.binary())})

    def choose(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found, count = shingles(rows["text"])
        parts = [np.frombuffer(unpacked(t.as_py()), np.int32) for t in answers.sort_by("bucket")["times"]]
        times = np.concatenate([np.zeros(0, np.int32), *parts])
        held = times[np.unique(found & _KEPT, return_inverse=True)[1]]
        order = np.lexsort((found, held, np.repeat(np.arange(len(count)), count)))
        text, place = ranges(np.where(count > 0, prefix_length(count, percent), 0))
        prefix = order[(np.cumsum(count) - count)[text] + place]
        shared = held[prefix] > 1
        ends = np.r_[0, np.cumsum(np.bincount(text[shared], minlength=len(count)))]
        return pa.table({
            "doc_id": rows["doc_id"], "n_shingles": count, "node": node_of(found, count),
            "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[prefix[shared]].view(np.int64)))})

    asked = texts.applyInArrow(ask, "bucket int, chunk int, shingles binary, times binary")
    answers = asked.groupBy("bucket").applyInArrow(answer, "bucket int, chunk int, times binary")
    return texts.cogroup(answers.groupBy("chunk")).applyInArrow(
        choose, "doc_id long, n_shingles long, node long, prefix array<long>")


class Block:
    """Sets that may be similar, with lists of the sets that hold each shingle."""

    def __init__(self, found: np.ndarray, count: np.ndarray, side: np.ndarray):
        self.count, self.owner, self.side = count, np.repeat(np.arange(len(count)), count), side
        _, self.token, self.times = np.unique(found, return_inverse=True, return_counts=True)
        self.ends = np.cumsum(count)

    def _shared(self, keep: np.ndarray, sets: np.ndarray) -> Iterator[np.ndarray]:
        """For each of ``sets``: how many kept elements it shares with every set."""
        token, owner = self.token[keep], self.owner[keep]
        order = np.argsort(token, kind="stable")
        holders, times = owner[order], np.bincount(token, minlength=len(self.times))
        starts, ends = np.cumsum(times) - times, np.searchsorted(owner, np.arange(len(self.count) + 1))
        for s in sets:
            own = token[ends[s] : ends[s + 1]]
            run, step = ranges(times[own])
            yield np.bincount(holders[starts[own][run] + step], minlength=len(self.count))

    def matches(self, percent: int, most: int = 4, check: float = 8.0) -> np.ndarray:
        """Candidates: pairs of sets that share enough of their prefixes, as a matrix.

        Each set takes the number of matches, up to ``most``, with the least
        estimated cost: entries read for its prefix, plus ``check`` for every
        candidate; reading r entries can't leave over r / m candidates with m matches.
        """
        rank = np.empty(len(self.token), np.int64)
        order = np.lexsort((self.token, self.times[self.token], self.owner))
        rank[order] = np.arange(len(order)) - np.repeat(self.ends - self.count, self.count)
        base, every = prefix_length(self.count, percent), np.arange(len(self.count))
        read = np.stack([np.bincount(self.owner, (self.times[self.token] - 1) * (rank < (base + m)[self.owner]), len(every))
                         for m in range(most)])
        needs = 1 + np.argmin(read * (1 + check / np.arange(1, most + 1))[:, None], axis=0)
        needs = np.minimum(needs, np.maximum(1, -(-self.count * percent // 100)))
        found = np.zeros((len(every), len(every)), bool)
        for m in np.unique(needs):  # a pair goes by the smaller need of the two
            long = every[needs >= m]
            for s, shared in zip(long, self._shared(rank < (base + m - 1)[self.owner], long), strict=True):
                pair = (np.minimum(needs[s], needs) == m) & (shared >= m)
                found[s] |= pair
        np.fill_diagonal(found, False)
        # Where two blocks meet, pairs within one of them are another cell's.
        return found & (self.side[:, None] != self.side) if len(np.unique(self.side)) > 1 else found

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Links that join all similar sets, each between two parts not joined before."""
        part, joins = np.arange(len(self.count)), []
        candidates = self.matches(percent)
        asked = np.flatnonzero(candidates.any(1))
        for s, shared in zip(asked, self._shared(np.ones(len(self.token), bool), asked), strict=True):
            similar = candidates[s] & (100 * shared >= percent * (self.count[s] + self.count - shared))
            for other in np.flatnonzero(similar & (part != part[s])):
                if part[other] != part[s]:
                    joins.append((s, other))
                    part[part == part[other]] = part[s]
        return joins


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each cell of texts; rows come sorted by cell."""

    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        found, count = shingles(table["text"])
        node = node_of(found, count)
        # Texts that share an id with the one meant, and copies of it, stay out.
        keep = np.flatnonzero(node == table["node"].to_numpy())
        keep = keep[np.unique(node[keep], return_index=True)[1]]
        ends = np.cumsum(count)
        sets = [found[ends[i] - count[i] : ends[i]] for i in keep]
        joins = Block(np.concatenate(sets), count[keep], table["side"].to_numpy()[keep]).links(percent) if sets else []
        pairs = node[keep][np.array(joins, np.int64).reshape(-1, 2)]
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    cell, rows = None, []
    for batch in batches:
        own = list(zip(batch.column("near").to_pylist(), batch.column("cell").to_pylist(), strict=True))
        at = 0
        while at < len(own):
            end = at + 1
            while end < len(own) and own[end] == own[at]:
                end += 1
            if own[at] != cell and rows:
                yield links(rows)
                rows = []
            cell = own[at]
            rows.append(batch.slice(at, end - at))
            at = end
    if rows:
        yield links(rows)


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of similar texts: (``doc_id``, ``n_shingles``, ``component_id``), a row for each row of ``docs``.

    ``component_id`` is the smallest id in reach over links. Texts without words
    (null ones too) link with nothing, nor do rows with a null id, whose component is
    null. Rows that share an id are one document: what is similar to either of
    them belongs to its group.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sets = checkpointed(prefixes(docs, percent))
    linkable = sets.where("doc_id is not null and n_shingles > 0")
    nodes = linkable.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix"))
    same_id = F.min("node").over(Window.partitionBy("doc_id"))
    groups = _groups(docs, nodes, linkable.select(F.col("node").alias("a"), same_id.alias("b")), percent)

    group = F.coalesce("component", "node").alias("group")
    placed = nodes.join(groups, "node", "left").select("node", "doc_id", group)
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    of_node = placed.join(least, "group").select("node", "component_id")
    found = sets.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("node")).alias("node"))
    return found.join(of_node, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _groups(docs: DataFrame, sets: DataFrame, joined_by: DataFrame, percent: int) -> DataFrame:
    """Component of every set of (``node``, ``doc_id``, ``prefix``) that is similar to another or joined to it: (``node``, ``component``)."""
    index = sets.select("node", F.explode("prefix").alias("token"))
    held = index.groupBy("token").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    index = checkpointed(index.join(held, "token"))
    nodes = index.select("node").distinct().join(sets.select("node", "doc_id"), "node")
    texts = checkpointed(docs.join(nodes, "doc_id").select("node", "text"))

    def compared(cells: DataFrame) -> DataFrame:
        rows = texts.join(cells, "node").repartition("near", "cell").sortWithinPartitions("near", "cell")
        return rows.mapInArrow(lambda batches: _compare(batches, percent), "a long, b long")

    parts = checkpointed(components(compared(_hub_cells(index)).unionByName(joined_by)))
    later = compared(_open_cells(index, parts))
    for end in ("a", "b"):  # what is left to join are components, not sets
        part = parts.select(F.col("node").alias(end), "component")
        later = later.join(part, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    wider = components(later).select(F.col("node").alias("part"), F.col("component").alias("wider"))
    part = F.coalesce("component", "node").alias("part")
    placed = sets.select("node").join(parts, "node", "left").select("node", part).join(wider, "part", "left")
    return placed.select("node", F.coalesce("wider", "part").alias("component"))


def _hub_cells(index: DataFrame) -> DataFrame:
    """Cells in which each set meets the least one that shares an element with it: (``node``, ``near``, ``side``, ``cell``).

    The sets around a hub are cut into blocks of bounded size, and the hub comes to each.
    """
    around = index.groupBy("node").agg(F.min("hub").alias("near")).where("node <> near")
    blocks = around.groupBy("near").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = around.join(blocks, "near").select("node", "near", F.pmod(F.xxhash64("node"), "blocks").alias("cell"))
    hubs = blocks.select(F.col("near").alias("node"), "near", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("cell"))
    return members.unionByName(hubs).withColumn("side", F.lit(0).cast("long"))


def _open_cells(index: DataFrame, parts: DataFrame) -> DataFrame:
    """Cells for sets that may be similar though ``parts`` (``node``, ``component``) has them in different components.

    Only elements that sets of several components hold count. Their holders meet
    around the least one. Each such neighbourhood is cut into blocks of bounded
    size, and a pair of blocks is a cell, unless both are of the neighbourhood's
    largest component.
    """
    parted = index.join(parts, "node", "left").select("token", "node", "hub", F.coalesce("component", "node").alias("part"))
    split = parted.groupBy("token").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a <> b").select("token")
    placed = checkpointed(parted.join(split, "token").select("node", F.col("hub").alias("near"), "part").distinct())
    sizes = placed.groupBy("near", "part").agg(F.count("*").alias("n")).groupBy("near").agg(
        F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n"))
    sizes = sizes.select("near", F.col("main.part").alias("main"), F.ceil(F.col("main.n") / BLOCK).alias("low"),
                         F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("high"))
    own, of_main, blocks = F.xxhash64("node"), F.col("part") == F.col("main"), F.col("low") + F.col("high")
    side = F.when(of_main, F.pmod(own, "low")).otherwise(F.col("low") + F.pmod(own, "high"))
    other = F.explode(F.sequence(F.when(of_main, F.col("low")).otherwise(F.lit(0).cast("long")), blocks - 1))
    return placed.join(sizes, "near").select("node", "near", side.alias("side"), blocks.alias("blocks"), other.alias("other")).select(
        "node", "near", "side", (F.least("side", "other") * F.col("blocks") + F.greatest("side", "other")).alias("cell"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents: similarity of 0.8 or more over five-word shingles."""
    return similar_groups(documents(spark, base))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: one row of each group stays, that with the smallest id; all columns stay.

    Every row counts for itself, so rows that share an id, or have none, are
    grouped by their texts like all others. A null id comes after all others.
    Texts without words are in no group and stay.
    """
    rows = checkpointed(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = similar_groups(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row")).alias("first")
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first)
    return rows.join(kept.select(F.col("first.__row").alias("__row")), "__row", "left_semi").select(*docs.columns)

"""Log probability of texts under a word model trained on the same corpus.

The model is a weighted backoff automaton. A state is the last two words read, if
training texts hold them side by side, else the last word, else the root. An arc
leads from a state to each word that followed it in training; where the next word
has no arc, the failure arc leads to the state with one word less, down to the
root, which has an arc for every word. Texts are read from left to right, and the
log weights of the arcs taken are added up.

The model grows with the corpus, so no task holds it whole. Documents form
chunks; a chunk asks for the counts of the words, pairs and triples it contains,
gets them back in the order asked, and walks its own part of the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bytetext import (
    Rolling, by_slices, joined, lower, mix, packed, rows_of, slices, unpacked, words, written)
from eventide.llm.tables import documents

#: Hash of the token that ends every text; it is also the state in which a text begins.
END = np.uint64(0x5851F42D4C957F2D)
_SALT = np.uint64(0xD6E8FEB86659FD93)
_KEPT = np.uint64(0xFFFFFFFFFFFFFF00)


def tokens(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of all tokens in a row, and the number of tokens of each text (at least its end)."""
    return by_slices(_tokens, texts)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = joined(texts)
    data = lower(data)
    starts, ends, first = words(data, bounds)
    return np.insert(Rolling(data)(starts, ends), first[1:], END), np.diff(first) + 1


def ngrams(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places with two words before them, and hashes of all tokens, then pairs, then triples (at those places).

    The state in which a text begins counts as one word. The lowest byte of a
    hash is cleared, which leaves 56 bits to tell n-grams apart.
    """
    before = np.r_[END, found[:-1]] if len(found) else found
    deep = np.flatnonzero(before != END)
    two = mix(before * _SALT + found) ^ _SALT
    three = mix(two[deep - 1] * _SALT + found[deep]) ^ _SALT
    return deep, np.concatenate([found, two, three]) & _KEPT


def by_bytes(values: np.ndarray) -> bytes:
    """Packed integers: first the lowest byte of each, then the next, so that high zeros take no room."""
    return packed(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    """Inverse of :func:`by_bytes`."""
    planes = np.frombuffer(unpacked(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def tally(grams: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, and how many of each are ``counted``."""
    grams, at = np.unique(grams, return_inverse=True)
    return grams, np.bincount(at, counted, len(grams)).astype(np.int64)


def _dealt(grams: np.ndarray, counts: np.ndarray, buckets: int, chunk: int) -> pa.Table:
    """Requests of one chunk: a row for each range of hashes that holds any of its grams."""
    width = (1 << 64) // buckets + 1
    cuts = np.searchsorted(grams, np.array([i * width for i in range(1, buckets)], np.uint64))
    ends = np.r_[0, cuts, len(grams)]
    asked = np.flatnonzero(np.diff(ends))
    split = [slice(ends[i], ends[i + 1]) for i in asked]
    return pa.table({
        "bucket": pa.array(asked, pa.int32()), "chunk": pa.array([chunk] * len(asked), pa.int32()),
        "grams": pa.array([by_bytes(np.diff(grams[s], prepend=np.uint64(0))) for s in split], pa.binary()),
        "counts": pa.array([by_bytes(counts[s].astype(np.int32)) for s in split], pa.binary())})


_REQUEST = "bucket int, chunk int, grams binary, counts binary"


def _sums(requests: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Grams of each request of one bucket, all distinct grams, and their counts over the corpus."""
    asked = [np.cumsum(from_bytes(g.as_py(), np.uint64), dtype=np.uint64) for g in requests["grams"]]
    counts = np.concatenate([from_bytes(c.as_py(), np.int32) for c in requests["counts"]])
    return asked, *tally(np.concatenate(asked), counts)


def _vocabulary(docs: DataFrame, buckets: int) -> tuple[int, int]:
    """Number of tokens in training texts, and of distinct ones."""

    def ask(batches):
        for part in slices(batches, "text", 8 << 20):
            found, sizes = tokens(part.column("text"))
            grams, counts = tally(found & _KEPT, np.repeat(part.column("train").to_numpy(zero_copy_only=False), sizes))
            yield from _dealt(grams[counts > 0], counts[counts > 0], buckets, 0).to_batches()

    def count(requests: pa.Table) -> pa.Table:
        _, grams, counts = _sums(requests)
        return pa.table({"n": [int(counts.sum())], "v": [len(grams)]})

    found = docs.select("text", "train").mapInArrow(ask, _REQUEST).groupBy("bucket").applyInArrow(count, "n long, v long")
    total = found.agg(F.sum("n"), F.sum("v")).first()
    return total[0] or 0, total[1] or 0


def walk(word: np.ndarray, pair: np.ndarray, triple: np.ndarray, deep: np.ndarray, total: int,
         strengths: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Weight at the root, and weight of the path taken, for each token of a row of texts.

    Takes the training counts of tokens, pairs and triples as :func:`ngrams` lists
    them. An arc's weight is its share of what followed the state, mixed with
    the weight from the shorter state; without an arc only the failure arc's part
    is left. The state at a token is known from the two before it, so all steps are
    taken at once, the shortest states first.
    """

    def step(shorter: np.ndarray, arc: np.ndarray, state: np.ndarray, strength: float) -> np.ndarray:
        return (arc + strength * shorter) / (state + strength)

    root = (word + 1) / total
    taken = step(root, pair, np.r_[word[-1:], word[:-1]], strengths[0])  # the last token is an end, as before the first
    taken[deep] = step(taken[deep], triple, pair[deep - 1], strengths[1])
    return root, taken


def score(docs: DataFrame, strengths: tuple[float, float] = (1000.0, 10.0), chunk_bytes: int = 6 << 20) -> DataFrame:
    """Log probability (base 10) of each text of (``doc_id``, ``text``, ``train``).

    Rows with ``train`` teach the model. Returns ``doc_id``, ``train``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single words, one added to each count) and ``score``.
    ``strengths`` are the numbers of observations at which states of one and of two
    words trust their own arcs as much as the shorter state. A null text
    counts as empty and consists of its end. Repeated rows count, and are scored, each.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "train")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    n, v = _vocabulary(docs, chunks)
    placed = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))

    def pack(batches):
        for part in slices(batches, "text", 32 << 20):
            chunk = part.column("chunk").to_numpy()
            order = np.argsort(chunk, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(chunk[order])) + 1):
                own = written(part.select(["doc_id", "text", "train"]).take(pa.array(rows)))
                yield pa.RecordBatch.from_arrays([pa.array([chunk[rows[0]]], pa.int32()), pa.array([own])], ["chunk", "rows"])

    def read(own: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        texts = pa.concat_tables([rows_of(r.as_py()) for r in own["rows"]])
        found, sizes = tokens(texts["text"])
        return texts, found, sizes, *ngrams(found)

    def ask(own: pa.Table) -> pa.Table:
        texts, _, sizes, deep, grams = read(own)
        counted = np.repeat(texts["train"].to_numpy(), sizes)
        return _dealt(*tally(grams, np.r_[counted, counted, counted[deep]]), chunks, own["chunk"][0].as_py())

    def answer(requests: pa.Table) -> pa.Table:
        asked, grams, counts = _sums(requests)
        found = [by_bytes(counts[np.searchsorted(grams, a)]) for a in asked]
        return pa.table({"bucket": requests["bucket"], "chunk": requests["chunk"], "counts": pa.array(found, pa.binary())})

    def join(own: pa.Table, answers: pa.Table) -> pa.Table:
        texts, found, sizes, deep, grams = read(own)
        counts = np.concatenate([from_bytes(c.as_py(), np.int64) for c in answers.sort_by("bucket")["counts"]])
        seen = counts[np.unique(grams, return_inverse=True)[1]]
        word, pair, triple = np.split(seen, [len(found), 2 * len(found)])
        root, taken = walk(word, pair, triple, deep, n + v + 1, strengths)
        at = np.cumsum(sizes) - sizes
        return pa.table({
            "doc_id": texts["doc_id"], "train": texts["train"], "n_tokens": sizes,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), at), "train_tokens": np.full(len(sizes), n),
            "base_score": np.add.reduceat(np.log10(root), at), "score": np.add.reduceat(np.log10(taken), at)})

    own = placed.mapInArrow(pack, "chunk int, rows binary").groupBy("chunk")
    answers = own.applyInArrow(ask, _REQUEST).groupBy("bucket").applyInArrow(answer, "bucket int, chunk int, counts binary")
    result = ("doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    return own.cogroup(answers.groupBy("chunk")).applyInArrow(join, result)


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document; a seventh of them, by checksum of the id, is kept out of training."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score(documents(spark, base).withColumn("train", ~held))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")

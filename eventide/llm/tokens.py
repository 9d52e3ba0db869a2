"""Byte-pair encoding through a table of distinct words, and decoding by vocabulary.

Texts are split into words. Each slice of documents sends its list of distinct
words to buckets, where equal words of all chunks meet and are encoded a single
time. The ids come back in the order of the list and are joined to the texts by
the positions of their words.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.bytetext import packed, ranges, rows_of, slices, unpacked, written
from eventide.llm.tables import documents

#: No token of a tokenizer that drops white space reaches across these gaps.
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@functools.cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of this Python worker. Spark runs a task on each core, so it gets no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def numbers(data: bytes) -> np.ndarray:
    """32-bit integers from packed bytes."""
    return np.frombuffer(unpacked(data), np.int32)


def from_numbers(values: list[int]) -> bytes:
    """Packed 32-bit integers."""
    return packed(np.array(values, np.int32).tobytes())


def _listed(texts: pa.ChunkedArray, buckets: int) -> tuple[list[np.ndarray], dict[int, list[str]]]:
    """Texts as places in their list of distinct words; and that list, dealt to buckets by the words' checksums."""
    places: dict[str, int] = {}
    found = [np.array([places.setdefault(w, len(places)) for w in WORDS.findall(t.as_py())], np.int32) for t in texts]
    dealt: dict[int, list[str]] = {}
    for word in places:
        dealt.setdefault(zlib.crc32(word.encode()) % buckets, []).append(word)
    at, order = 0, np.empty(len(places), np.int32)
    for bucket in sorted(dealt):
        order[[places[w] for w in dealt[bucket]]] = np.arange(at, at := at + len(dealt[bucket]))
    return [order[f] for f in found], dealt


def _joined_ids(texts: list[np.ndarray], counts: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Ids of each text, given as places in a list of words; ``ids`` holds those of all listed words, ``counts`` of each.

    It goes text by text, as the places of ids take several times their own room.
    """
    starts, lengths, parts = np.cumsum(counts) - counts, [0], [ids[:0]]
    for places in texts:
        word, step = ranges(counts[places])
        parts.append(ids[starts[places][word] + step])
        lengths.append(len(word))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate(parts)))


def encode(docs: DataFrame, tokenizer_file: str, *keep: str, slice_bytes: int = 6 << 20) -> DataFrame:
    """Token ids of every whole text: the columns ``keep``, then ``ids``.

    For tokenizers that drop white space. Equals the tokenizer's own encoding of
    the text without added special tokens, truncation or padding. A null text
    counts as empty and gets an empty list; repeated rows stay repeated. ``docs``
    should come from files, or another source with a fixed order of rows: if
    lost rows come back in another order, the job fails and has to be run again.
    """
    with open(tokenizer_file, encoding="utf-8") as fh:
        vocabulary = fh.read()
    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("__text"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("__text"))).first()[0] or 0) // slice_bytes

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for place, part in enumerate(slices(batches, "__text", slice_bytes)):
            rows = written(part)
            name = f"{task}-{place}-{zlib.crc32(rows)}"
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([rows], pa.binary())], ["slice", "rows"])

    def ask(own: pa.Table) -> pa.Table:
        _, dealt = _listed(rows_of(own["rows"][0].as_py())["__text"], buckets)
        return pa.table({
            "bucket": pa.array(dealt, pa.int32()), "slice": pa.array([own["slice"][0].as_py()] * len(dealt), pa.string()),
            "words": pa.array([packed(" ".join(w).encode()) for w in dealt.values()], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        tokenizer = _tokenizer(vocabulary)
        lists = [unpacked(w.as_py()).decode().split(" ") for w in asked["words"]]
        distinct = list(dict.fromkeys(w for words in lists for w in words))
        known = {}
        for at in range(0, len(distinct), 2048):  # an encoding takes far more room than its ids
            part = distinct[at : at + 2048]
            encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
            known.update(zip(part, (e.ids for e in encoded), strict=True))
        return pa.table({
            "bucket": asked["bucket"], "slice": asked["slice"],
            "counts": pa.array([from_numbers([len(known[w]) for w in words]) for words in lists], pa.binary()),
            "ids": pa.array([from_numbers([i for w in words for i in known[w]]) for words in lists], pa.binary())})

    def join(own: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows_of(own["rows"][0].as_py())
        words, _ = _listed(rows["__text"], buckets)
        answers = answers.sort_by("bucket")
        none = np.zeros(0, np.int32)
        counts = np.concatenate([none, *(numbers(c.as_py()) for c in answers["counts"])]).astype(np.int64)
        ids = np.concatenate([none, *(numbers(i.as_py()) for i in answers["ids"])])
        found = _joined_ids(words, counts, ids)
        return pa.table([*rows.columns[:-1], found], names=[*keep, "ids"])

    own = texts.mapInArrow(pack, "slice string, rows binary").groupBy("slice")
    answers = own.applyInArrow(ask, "bucket int, slice string, words binary").groupBy("bucket").applyInArrow(
        answer, "bucket int, slice string, counts binary, ids binary")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema.fields]
    return own.cogroup(answers.groupBy("slice")).applyInArrow(join, ", ".join([*fields, "ids array<int>"]))


def decode(encoded: DataFrame, tokenizer_file: str, *keep: str) -> DataFrame:
    """Text of every list of ``ids``, special tokens included: the columns ``keep``, then ``decoded``.

    Ids are looked up in the vocabulary's table of pieces, which every task
    holds (its size is the vocabulary's). Pieces are joined by the tokenizer's
    own decoder, or by spaces where it has none. Null counts as no ids.
    """
    with open(tokenizer_file, encoding="utf-8") as fh:
        vocabulary = fh.read()
    kept = encoded.select(*keep, F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        pieces = np.full(1 + max(tokenizer.get_vocab(True).values(), default=0), None, object)
        for piece, i in tokenizer.get_vocab(True).items():
            pieces[i] = piece
        join = tokenizer.decoder.decode if tokenizer.decoder else " ".join
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [join(pieces[i.values.to_numpy()].tolist()) for i in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*keep, "decoded"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]]
    return kept.mapInArrow(run, ", ".join([*fields, "decoded string"]))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again: token count, and digests of ids and text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode(documents(spark, base), path, "doc_id")
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256)
    return decode(
        encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), "ids"),
        path, "doc_id", "n_tokens", "ids_sha256",
    ).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))

"""Spelling variants: words one edit apart, and the common form behind each rare one.

Words form a trie, kept as a table of edges. A word walks it as a state (word,
position, node, edits) that joins the edges level by level. While no edit is
made the state stays on the word's own path, so all those states are known at
the start. At each branching it may take a foreign edge: with one letter replaced,
left out or put in. From there on, the rest has to match exactly.

Two words one edit apart agree in the first half of one of them or in the
second. So words also stand in the trie from back to front, and only nodes beyond
a word's first half count. Chains without branches are single edges, which keeps
the number of levels low for words of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.bytetext import Rolling, joined, ranges, slices
from eventide.llm.tables import checkpointed

LETTERS = "[A-Za-zÀ-ÿ]+"
_END = "\0"  # closes every word in the trie, so that no word is the beginning of another
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """Each run of Latin letters in each text, A-Z in lower case: (``doc_id``, ``word``)."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word"))


def _shared_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes that a text may share with others: (``id``, ``back``, ``depth``, ``node``, ``next``).

    Rows come sorted by text. A text shares no node deeper than what it has in common
    with its neighbours in that order; at the ends of the input, where a neighbour
    is unknown, all its nodes count. ``next`` is the code point of the letter that follows.
    """
    for batch in slices(batches, "text"):
        data, bounds = joined(batch.column("text"))
        letters = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]  # where each letter begins
        first = np.searchsorted(letters, bounds)
        length, hashes = np.diff(first), Rolling(data)
        codes = np.frombuffer("".join(batch.column("text").to_pylist()).encode("utf-32-le"), np.int32)
        low, high = np.zeros(len(length) - 1, np.int64), np.minimum(length[:-1], length[1:])
        while (low < high).any():  # the longest equal beginning of two neighbours, by halving
            middle = (low + high + 1) // 2
            same = (hashes(bounds[:-2], letters[first[:-2] + middle])
                    == hashes(bounds[1:-1], letters[first[1:-1] + middle]))
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        deepest = np.minimum(np.maximum(np.r_[length[0], low], np.r_[low, length[-1]]), length - 1)
        start = (length - 1) // 2  # the first half of the word, or of one a letter shorter
        text, step = ranges(np.maximum(0, deepest - start + 1))
        depth = start[text] + step
        at = first[:-1][text] + depth
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(text)), batch.column("back").take(pa.array(text)),
            pa.array(depth.astype(np.int32)),
            pa.array(hashes(bounds[:-1][text], letters[at]).view(np.int64)),
            pa.array(codes[at]),
        ], ["id", "back", "depth", "node", "next"])


def _bit(letter: str) -> str:
    """One of 64 bits for a letter's code point, as SQL."""
    return f"shiftleft(1L, {letter} % 64)"


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie of distinct ``word`` values with their ``id``, as two tables.

    Its edges are (``node``, ``first``, ``label``, ``child``, ``next``, ``near``): an edge
    that ends a word names it in ``near`` and has no ``child``; ``next`` marks the letters
    that may follow at a ``child``. The states without an edit are (``id``, ``node``,
    ``rest``), with the letters still to read.
    """
    forth, back = F.concat(F.lit("<"), "word", F.lit(_END)), F.concat(F.lit(">"), F.reverse("word"), F.lit(_END))
    ways = F.explode(F.array(F.struct(F.lit(False).alias("back"), forth.alias("text")),
                             F.struct(F.lit(True).alias("back"), back.alias("text")))).alias("way")
    texts = words.select("id", ways).select("id", "way.*")
    ordered = texts.repartitionByRange("text").sortWithinPartitions("text")
    shared = checkpointed(ordered.mapInArrow(_shared_nodes, "id long, back boolean, depth int, node long, next int"))
    branching = shared.groupBy("node").agg(F.min("next").alias("a"), F.max("next").alias("b"),
                                           F.bit_or(F.expr(_bit("next"))).alias("letters")).where("a <> b")
    paths = shared.join(branching.select("node", "letters"), "node").groupBy("id", "back").agg(
        F.array_sort(F.collect_list(F.struct("depth", "node", "letters"))).alias("path"))
    stops = texts.join(paths, ["id", "back"]).select("id", "text", "path", F.posexplode("path").alias("i", "at"))
    following = F.get("path", F.col("i") + 1)
    placed = checkpointed(stops.select(
        "id", "at.node", F.expr("substring(text, at.depth + 1)").alias("rest"),
        (following["depth"] - F.col("at.depth")).alias("size"), following["node"].alias("child"), following["letters"].alias("next"),
        (F.col("at.depth") >= F.floor(F.length("text") / 2)).alias("beyond")))
    edges = placed.select("node", F.substring("rest", 1, 1).alias("first"),
                          F.expr("substring(rest, 1, coalesce(size, length(rest)))").alias("label"), "child", "next",
                          F.when(F.col("child").isNull(), F.col("id")).alias("near")).distinct()
    return checkpointed(edges), placed.where("beyond").select("id", "node", "rest")


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words with one letter replaced, left out or put in: (``id``, ``near``), both ways round."""
    edges, states = _trie(words)
    size = "length(label)"
    ways = F.expr(f"""filter(array(
        named_struct('same', substring(rest, 2, {size} - 1) = substring(label, 2), 'rest', substring(rest, {size} + 1)),
        named_struct('same', substring(rest, 2, {size}) = label, 'rest', substring(rest, {size} + 2)),
        named_struct('same', substring(rest, 1, {size} - 1) = substring(label, 2), 'rest', substring(rest, {size}))),
        way -> way.same)""")
    foreign = states.join(edges, "node").where("first <> substring(rest, 1, 1)")
    moved = foreign.select("id", "child", "next", "near", F.explode(ways).alias("way")).select("id", "child", "next", "near", "way.rest")
    ended = []
    while True:
        # A word is found where both end together; inside the trie, some letter has to match next.
        able = f"if(near is null, rest <> '' and (next & {_bit('ascii(rest)')}) <> 0, rest = '')"
        moved = checkpointed(moved.where(able).select("id", "child", "near", "rest"))
        ended.append(moved.where("near is not null").select("id", "near"))
        inside = moved.where("near is null").select("id", F.col("child").alias("node"), "rest",
                                                    F.substring("rest", 1, 1).alias("first"))
        if inside.isEmpty():
            return reduce(DataFrame.unionByName, ended).distinct()
        moved = inside.join(edges, ["node", "first"]).where("startswith(rest, label)").select(
            "id", "child", "next", "near", F.expr(f"substring(rest, {size} + 1)").alias("rest"))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each distinct ``word`` with its near words: (``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``).

    ``words`` has a row for each occurrence. Words of fewer than ``min_length``
    letters or ``min_count`` occurrences are left out, null ones too. ``form`` is the
    near word found most often (the first in code-point order, among equals), if it
    occurs ``ratio`` times as often; ``root`` is where forms of forms end.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    known = checkpointed(counted.where(F.col("n") >= min_count).select(F.xxhash64("word").alias("id"), "word", "n"))
    other = known.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("less"), "word").alias("other"))
    near = neighbours(known).join(other, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = checkpointed(known.join(near, "id", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))

    forms = found.where("form is not null").select("word", "form")
    roots, ahead = forms.select("word", F.col("form").alias("root")), forms.select(F.col("word").alias("root"), "form")
    while True:  # each form is more frequent than the last, so this ends soon
        roots = checkpointed(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("form", "root").alias("root"), F.col("form").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

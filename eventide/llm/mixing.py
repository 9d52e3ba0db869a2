"""Mixing of sources to target weights, in DataFrame operations only.

The words of each source are packed end to end and cut into blocks of fixed
length. The mix has a slot for each block it takes; shard by shard, slots are
dealt to the sources at random. A source's slots walk through a pseudorandom
permutation of its blocks, so no block comes up again before all others did.
The words of every slot are then stored with its shard and its random place there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.once import computed_once
from eventide.llm.tables import WORD, checkpointed
from eventide.plans import table

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SHARD_SLOTS = 1024
#: Up to so many bytes, the table of sources goes to every task.
SMALL_TABLE = 32 << 20
SALTS = 64
#: Steps of the permutations: primes, so that one of any three has no factor in common with a count below 10**18.
STRIDES = (1000003, 1000033, 1000037)


def _running(df: DataFrame, group: str, part: str, order: str, value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over a group's earlier rows.

    ``part`` cuts a group into consecutive parts of bounded size. Only the sums
    of parts are ordered in one window, so a group may hold most of all rows.
    """
    parts = df.groupBy(group, part).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__parts", F.coalesce(F.sum("__sum").over(earlier), F.lit(0))).drop("__sum")
    inside = Window.partitionBy(group, part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = own.join(parts, [group, part])
    return joined.withColumn("before", F.col("__parts") + F.col("__inside")).drop("__parts", "__inside")


def targets(sized: DataFrame, block: int) -> DataFrame:
    """One row for each source: its number, size, target in words, and blocks.

    Sources in code point order, null last, weigh 5, 2, 1 and again from 5.
    They share the size of the whole corpus by weight, but none gets more than
    three times its own size; what is over goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int"))
    sources = sources.withColumn("number", number).withColumn("weight", weight.cast("double"))
    most = F.col("source_size") * MOST_PASSES
    lower = Window.orderBy(most / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    # Per unit of weight, what is left for a source once those that reach their limit sooner are served;
    # the largest such level is the one at which all is given out.
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(lower), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(lower), F.lit(0.0)))
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return sources.select(
        "source", "number", "source_size",
        F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"),
        F.ceil(F.col("source_size") / block).alias("blocks"))


def _with_sources(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sized`` with the columns of its sources.

    Where there are too many sources to send to every task, each comes ``SALTS``
    times, and the rows of a large source are dealt among these copies.
    """
    same = sized.source.eqNullSafe(sources.source)
    room = sources.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 64)).first()[0] or 0
    if room <= SMALL_TABLE:
        return sized.join(F.broadcast(sources), same).drop("source")
    copies = sources.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("merge")
    salt = F.pmod(F.xxhash64("row"), F.lit(SALTS))
    return sized.withColumn("salt", salt).join(copies, same & (F.col("salt") == F.col("copy"))).drop("source", "salt", "copy")


def _below(share: Column, shard: Column) -> Column:
    """How many of a shard's slots fall below ``share``; each slot has its own random point within its stretch."""
    at = share * SHARD_SLOTS
    slot = F.floor(at)
    point = F.pmod(F.xxhash64(F.lit(17), shard, slot), F.lit(1 << 30)) / float(1 << 30)
    return F.when(share >= 1, F.lit(SHARD_SLOTS)).otherwise(slot + (point < at - slot).cast("long"))


def drawn_blocks(sources: DataFrame) -> DataFrame:
    """The block in each slot of the mix: (``number``, ``block``, ``shard``, ``slot``); slots count within a source."""
    every, lower = Window.partitionBy(), Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    slots = F.col("target") * F.col("blocks") / F.col("source_size")  # a source's last block may be short
    dealt = sources.where("source_size > 0").withColumn("slots", slots).withColumn("all", F.sum("slots").over(every))
    dealt = dealt.withColumn("low", F.coalesce(F.sum("slots").over(lower), F.lit(0.0)))
    shards = F.ceil(F.col("all") / SHARD_SLOTS)
    dealt = dealt.select("number", "blocks", "low", (F.col("low") + F.col("slots")).alias("high"), "all",
                         F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)).alias("shard"))
    # The last shard is as short as what is left: its slots beyond the end belong to nobody.
    width = F.least(F.lit(1.0), F.col("all") / SHARD_SLOTS - F.col("shard"))
    counts = dealt.withColumn(
        "count", _below(F.col("high") / F.col("all") * width, F.col("shard"))
        - _below(F.col("low") / F.col("all") * width, F.col("shard")))
    counts = _running(counts.withColumn("part", F.floor(F.col("shard") / 1024)), "number", "part", "shard", "count")
    slot = F.explode(F.sequence("before", F.col("before") + F.col("count") - 1)).alias("slot")
    taken = counts.where("count > 0").select("number", "blocks", "shard", slot)
    taken = taken.where(F.col("slot") < MOST_PASSES * F.col("blocks"))
    stride = F.coalesce(*(F.when(F.col("blocks") % p != 0, F.lit(p)) for p in STRIDES))
    turn = F.pmod(F.xxhash64("number", F.floor(F.col("slot") / F.col("blocks"))), F.col("blocks"))
    index = (F.col("slot") % F.col("blocks") * stride + turn) % F.col("blocks")
    return taken.select("number", index.alias("block"), "shard", "slot")


def _drawn(docs: DataFrame, keep: tuple[str, ...], block: int, text: bool) -> tuple[DataFrame, DataFrame]:
    """All documents with their sources' targets, and which words of them each slot of the mix holds.

    The latter has ``row``, ``number``, ``shard``, ``slot``, and the stretch of ``words`` words after the first ``start``.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(docs.select(
        F.struct(*keep).alias("kept"), "source", size.alias("size"), F.monotonically_increasing_id().alias("row"),
        *[F.col("text")] * text), "zstd")
    sources = checkpointed(targets(sized, block))
    placed = _with_sources(sized, sources)
    part = F.shiftright("row", 33)  # the input partition
    full = _running(placed.where("size > 0").select("row", "number", "size", part.alias("part")), "number", "part", "row", "size")
    end = F.col("before") + F.col("size")
    pieces = full.select("row", "number", "before", end.alias("end"), F.explode(
        F.sequence(F.floor(F.col("before") / block), F.floor((end - 1) / block))).alias("block"))
    first = F.greatest("before", F.col("block") * block)
    words = F.least("end", (F.col("block") + 1) * block) - first
    return placed, pieces.join(drawn_blocks(sources).hint("merge"), ["number", "block"]).select(
        "row", "number", "shard", "slot", (first - F.col("before")).alias("start"), words.alias("words"))


def _counted(placed: DataFrame, drawn: DataFrame) -> DataFrame:
    """Each document with the number of its words in the mix."""
    taken = drawn.groupBy("row").agg(F.sum("words").alias("taken"))
    return placed.join(taken.hint("merge"), "row", "left").select(
        "kept.*", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def _mixture(placed: DataFrame, drawn: DataFrame) -> DataFrame:
    """The words in each slot of the mix: one row for each document in a slot."""
    stretches = drawn.groupBy("row").agg(F.collect_list(F.struct("shard", "number", "slot", "start", "words")).alias("stretches"))
    found = placed.select("row", "kept", "text").join(stretches.hint("merge"), "row")
    found = computed_once(found, all=F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    cut = F.transform("stretches", lambda s: F.struct(
        s["shard"].alias("shard"), F.xxhash64(F.lit(23), s["number"], s["slot"]).alias("place"), s["words"].alias("words"),
        F.array_join(F.slice("all", (s["start"] + 1).cast("int"), s["words"].cast("int")), " ").alias("text")))
    return found.select("row", "kept", F.inline(cut))


def mixed_text(docs: DataFrame, block: int = 32) -> DataFrame:
    """The mix itself: ``shard``, ``place``, ``doc_id``, ``source`` and ``text``, in order within each shard.

    A slot of the mix has one ``place`` and a block of words, which come from one
    document or from several that follow each other in their source.
    """
    mixture = _mixture(*_drawn(docs, ("doc_id", "source"), block, text=True))
    return mixture.repartition("shard").sortWithinPartitions("shard", "place", "row").select("shard", "place", "kept.*", "text")


def mix(docs: DataFrame, *keep: str, block: int = 32) -> DataFrame:
    """Make the mix, and tell how many words it holds of every document, repeats counted.

    Returns the columns ``keep``, then ``size``, ``source_size``, ``target`` and
    ``taken``, one row for each row of ``docs``. A null or empty text has no
    words and gives none. Null is a source of its own. Reruns agree. Longer
    blocks mean fewer rows to join, and coarser shares for small sources.
    """
    placed, drawn = _drawn(docs, keep, block, text=True)
    return _counted(placed, checkpointed(_mixture(placed, drawn), "zstd"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    return mix(table(spark, base, "documents").select("doc_id", "source", "text"), "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix holds them: each row as often as its words are taken; all columns stay.

    A row taken 1.4 times comes once or, with a chance of 0.4, twice. So a source
    keeps its share of words even where all its documents are taken at one rate.
    Copies with the same id, source and number of words count together, so that
    no text has to travel with the counts.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rates = _counted(*_drawn(docs, ("doc_id", "source"), 32, text=False)).groupBy(
        F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size")
    ).agg(F.avg(F.try_divide("taken", "size")).alias("__rate"))
    # Each row has a chance of its own, so that copies aren't all kept or all dropped.
    chance = F.pmod(F.xxhash64(F.lit(29), F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    same = docs.doc_id.eqNullSafe(F.col("__id")) & docs.source.eqNullSafe(F.col("__source")) & (size == F.col("__size"))
    rows = docs.withColumn("__chance", chance).join(rates.where("__rate > 0"), same)
    rows = rows.withColumn("__times", F.floor(F.col("__rate") + F.col("__chance")).cast("int")).where("__times > 0")
    return rows.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(*docs.columns)

"""Page behaviour messages and page popularity.

A behaviour message is ``page_id|clicks|stay_minutes|vote``. Fields are split
on ``|`` with trailing empty fields dropped; fields after the fourth are
ignored. The three numbers are read as 32-bit floats (white space and
exponent form allowed), and a page's score is
``0.8 * clicks + 0.8 * stay_minutes + vote`` computed in double from those
float values, so the float rounding step is kept. Popularity is the running
sum of scores, optionally on top of opening totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import parse_float32, split_fields
from eventide.functions.once import computed_once, handle_errors

CLICK_WEIGHT = 0.8
STAY_WEIGHT = 0.8
VOTE_WEIGHT = 1.0

BEHAVIOR_COLUMNS = ["page_id", "clicks", "stay_minutes", "vote"]


def parse_behavior(df: DataFrame, value: str = "value", on_error: str = "keep") -> DataFrame:
    """Add ``page_id``, ``clicks``, ``stay_minutes``, ``vote`` and ``error``.

    ``error`` is null for a valid message and otherwise names why it does not
    parse; the typed fields are null for invalid messages. The split and the
    number parsing each run once per row. ``on_error`` is ``keep``, ``drop``
    or ``fail`` (see :func:`eventide.functions.once.handle_errors`).
    """
    fields = computed_once(df, _fields=split_fields(F.col(value), "|"))
    f = F.col("_fields")
    typed = computed_once(
        fields,
        _clicks=parse_float32(F.get(f, 1)),
        _stay=parse_float32(F.get(f, 2)),
        _vote=parse_float32(F.get(f, 3)),
    )
    error = (
        F.when(F.col(value).isNull(), F.lit("null payload"))
        .when(F.size(f) < 4, F.lit("fewer than four fields"))
        .when(F.col("_clicks").isNull(), F.lit("clicks is not a number"))
        .when(F.col("_stay").isNull(), F.lit("stay_minutes is not a number"))
        .when(F.col("_vote").isNull(), F.lit("vote is not a number"))
    )
    ok = error.isNull()
    return handle_errors(typed.select(
        *[c for c in df.columns],
        F.when(ok, F.get(f, 0)).alias("page_id"),
        F.when(ok, F.col("_clicks")).alias("clicks"),
        F.when(ok, F.col("_stay")).alias("stay_minutes"),
        F.when(ok, F.col("_vote")).alias("vote"),
        error.alias("error"),
    ), on_error)


def behavior_score(clicks: Column, stay: Column, vote: Column,
                   weights: tuple[float, float, float] = (CLICK_WEIGHT, STAY_WEIGHT, VOTE_WEIGHT)) -> Column:
    """Weighted score in double from float inputs."""
    wc, ws, wv = weights
    return (F.lit(wc) * clicks.cast("double") + F.lit(ws) * stay.cast("double")
            + F.lit(wv) * vote.cast("double"))


def score_events(df: DataFrame, weights: tuple[float, float, float] = (CLICK_WEIGHT, STAY_WEIGHT, VOTE_WEIGHT)) -> DataFrame:
    """Add ``score`` to parsed behaviour rows."""
    return df.withColumn("score", behavior_score(F.col("clicks"), F.col("stay_minutes"), F.col("vote"), weights))


def running_totals(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """All-time sum of ``value`` per ``key``. On a stream this is a stateful
    aggregation whose totals never expire; on a table, a plain sum."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def with_opening_totals(totals: DataFrame, seed: DataFrame, key: str, value: str) -> DataFrame:
    """Add opening totals (a null counts as 0) to a table of totals; keys
    only in ``seed`` appear with their opening total."""
    opening = seed.select(key, F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias(value))
    return running_totals(totals.select(key, value).unionByName(opening), key, value, value)


def page_totals(scores: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Popularity per page: sum of scores on top of opening totals.

    ``seed`` has ``page_id`` and ``popularity``; a null opening total counts as
    0 and seed pages appear even when they have no events. The sum is a
    partial + final hash aggregate, so a hot page is combined inside each task
    before the shuffle.
    """
    contributions = scores.select("page_id", F.col("score").alias("popularity"))
    if seed is None:
        return running_totals(contributions, "page_id", "popularity", "popularity")
    return with_opening_totals(contributions, seed, "page_id", "popularity")


def top_pages(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular pages with ``rank`` 1..k; ties by ``page_id``
    ascending (binary order). Runs as a per-partition top-k and a merge of
    ``k`` rows per partition (``TakeOrderedAndProject``), never a full sort."""
    ordering = [F.col("popularity").desc(), F.col("page_id").asc()]
    best = totals.orderBy(*ordering).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
        "page_id",
        "popularity",
    )


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    The filter on ``row_number`` lets Spark insert a partial window group
    limit before the shuffle, so each task forwards at most ``k`` rows per
    group and a hot group never lands whole in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def hourly_popularity(scores: DataFrame, time_col: str = "msg_time", width: str = "1 hour") -> DataFrame:
    """Sum and count of scores per page in tumbling windows of ``time_col``,
    aligned to whole UTC units; late records go to the window of their time."""
    return (
        scores.groupBy("page_id", F.window(time_col, width)["start"].alias("window_start"))
        .agg(F.sum("score").alias("popularity"), F.count(F.lit(1)).alias("events"))
    )


def daily_top_pages(scores: DataFrame, k: int = 10, time_col: str = "msg_time") -> DataFrame:
    """The ``k`` most popular pages of each UTC day of ``time_col``."""
    daily = (
        scores.withColumn("day", F.to_date(time_col))
        .groupBy("day", "page_id")
        .agg(F.sum("score").alias("popularity"))
    )
    ranked = top_per_group(daily, "day", [F.col("popularity").desc(), F.col("page_id").asc()], k)
    return ranked.select("day", "rank", "page_id", "popularity")


def score_quantiles(scores: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of each page's scores, with
    the exact event count. ``percentile_approx`` returns observed scores and
    merges per-task sketches, so a hot page is summarised in parallel."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (
        scores.groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
        .select("page_id", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def page_profiles(events: DataFrame) -> DataFrame:
    """Each page as one point: ``events`` and ``features``, its mean clicks, stay and vote."""
    means = [F.avg(F.col(c).cast("double")) for c in ("clicks", "stay_minutes", "vote")]
    return events.groupBy("page_id").agg(F.count(F.lit(1)).alias("events"), F.array(*means).alias("features"))

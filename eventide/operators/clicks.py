"""JSON click events and per-user click analytics.

A click message is a JSON object with ``uid`` (a string, kept verbatim:
case and white space matter), ``click_count`` (a JSON number or a string
holding a decimal number, read as a double and truncated toward zero),
``event_time`` (epoch milliseconds as a JSON integer or integer string) and
``os_type``. Extra fields are ignored. The payload is parsed once per row into
Spark's VARIANT type, which keeps each field's JSON type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.json import as_epoch_millis, as_number, as_string, parse_payload, scalar_field
from eventide.functions.once import computed_once, handle_errors

CLICK_COLUMNS = ["uid", "event_time", "os_type", "click_count"]


def parse_clicks(df: DataFrame, value: str = "value", on_error: str = "keep") -> DataFrame:
    """Add ``uid``, ``event_time``, ``os_type``, ``click_count`` and ``error``
    (null when valid; typed fields are null for invalid messages)."""
    payload = computed_once(df, _json=parse_payload(F.col(value)))
    v = F.col("_json")
    fields = computed_once(
        payload,
        _uid=scalar_field(v, "uid"),
        _count=scalar_field(v, "click_count"),
        _time=scalar_field(v, "event_time"),
        _os=F.try_variant_get(v, "$.os_type", "string"),
    )
    uid, count, count_type = as_string(F.col("_uid")), as_number(F.col("_count")), F.col("_count.kind")
    count_int = count.try_cast("int")
    error = (
        F.when(F.col(value).isNull(), F.lit("null payload"))
        .when(F.col("_json").isNull(), F.lit("not valid JSON"))
        .when(uid.isNull(), F.lit("uid missing or not a string"))
        .when(count_type.isNull() | (count_type == "VOID"), F.lit("click_count missing or null"))
        .when(count.isNull(), F.lit("click_count not numeric"))
        .when(count_int.isNull(), F.lit("click_count out of range"))
    )
    ok = error.isNull()
    return handle_errors(fields.select(
        *df.columns,
        F.when(ok, uid).alias("uid"),
        F.when(ok, as_epoch_millis(F.col("_time"))).alias("event_time"),
        F.when(ok, F.col("_os")).alias("os_type"),
        F.when(ok, count_int).alias("click_count"),
        error.alias("error"),
    ), on_error)


def clicks_per_user(clicks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Total clicks and event count per ``uid`` (and optional extra keys)."""
    return clicks.groupBy(*by, "uid").agg(
        F.sum("click_count").cast("bigint").alias("clicks"),
        F.count(F.lit(1)).alias("events"),
    )


def clicks_by_os(clicks: DataFrame) -> DataFrame:
    """Clicks, events and exact distinct users per ``os_type`` (null is a group)."""
    return clicks.groupBy("os_type").agg(
        F.sum("click_count").cast("bigint").alias("clicks"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("uid").alias("users"),
    )


def clicks_per_window(clicks: DataFrame, width: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Clicks and events per user in tumbling event-time windows aligned to
    whole UTC units; rows without a time are left out, late rows kept."""
    return (
        clicks.where(F.col(time_col).isNotNull())
        .groupBy("uid", F.window(time_col, width)["start"].alias("window_start"))
        .agg(F.sum("click_count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("events"))
    )


def user_sessions(clicks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits: runs of a user's events that are at most ``gap`` apart.

    Events are joined to runs within each UTC day first, and then runs to
    sessions across days, so no task has to order all events of a busy user.
    Rows without a time are left out.
    """
    longest = int(_interval_seconds(gap) * 1_000_000)

    def joined(runs: DataFrame, *part: str) -> DataFrame:
        order = Window.partitionBy("uid", *part).orderBy("session_start", "session_end")
        apart = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(order)) > longest
        opens = runs.withColumn("_opens", F.coalesce(apart, F.lit(False)).cast("int"))
        return opens.withColumn("_run", F.sum("_opens").over(order)).groupBy("uid", *part, "_run").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"), F.sum("clicks").alias("clicks")).drop("_run")

    # Events of one moment are summed before the shuffle.
    moments = clicks.where(F.col("event_time").isNotNull()).groupBy("uid", "event_time").agg(
        F.count(F.lit(1)).alias("events"), F.sum("click_count").cast("bigint").alias("clicks"))
    runs = moments.select("uid", F.to_date("event_time").alias("_day"), F.col("event_time").alias("session_start"),
                          F.col("event_time").alias("session_end"), "events", "clicks")
    return joined(joined(runs, "_day").drop("_day"))


def retention(activity: DataFrame) -> DataFrame:
    """How many users first active on ``first_day`` are active on each ``day``.

    ``activity`` has ``uid`` and ``day``; repeated rows count once.
    """
    first = F.min("day").over(Window.partitionBy("uid"))
    days = activity.where(F.col("day").isNotNull()).select("uid", "day").distinct()
    return days.withColumn("first_day", first).groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("users"))


def daily_users_approx(clicks: DataFrame, rsd: float = 0.01, time_col: str = "event_time") -> DataFrame:
    """Estimated distinct users (HyperLogLog++) and exact events per UTC day."""
    return (
        clicks.where(F.col(time_col).isNotNull())
        .groupBy(F.to_date(time_col).alias("day"))
        .agg(F.approx_count_distinct("uid", rsd).alias("users"), F.count(F.lit(1)).alias("events"))
    )


def keyed_messages(clicks: DataFrame, key: str = "uid", value: str = "value") -> DataFrame:
    """Messages keyed by user id with the original payload, so that a
    keyed topic keeps each user's events in one partition."""
    return clicks.select("msg_partition", "msg_offset", F.col(key).alias("key"), F.col(value).alias("value"))


def topic_positions(messages: DataFrame, partitions: int = 8) -> DataFrame:
    """Where keyed messages go in a topic: ``target_partition`` by the key alone, and ``target_offset``.

    Offsets run from 0 in each target partition, by source partition and offset,
    so messages of one key keep their order. They are counted within blocks of source
    offsets first, so no task has to number a whole partition.
    """
    block = F.floor(F.col("msg_offset") / 65_536).alias("block")
    target = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("target_partition")
    dealt = messages.select("*", target, block)
    part = ["target_partition", "msg_partition", "block"]
    before = Window.partitionBy("target_partition").orderBy("msg_partition", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*part).agg(F.count(F.lit(1)).alias("n")).select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy("msg_offset")) - 1
    return dealt.withColumn("place", place).join(starts, part).select(
        "msg_partition", "msg_offset", "target_partition", (F.col("first") + F.col("place")).alias("target_offset"), "key", "value")


def user_sketches(clicks: DataFrame, size: int = 14) -> DataFrame:
    """One mergeable summary of users (``users``, a HyperLogLog sketch) per UTC ``day`` of event time."""
    timed = clicks.where(F.col("event_time").isNotNull())
    # Sketches skip empty strings, which are valid ids, so they get hashes.
    return timed.groupBy(F.to_date("event_time").alias("day")).agg(F.hll_sketch_agg(F.xxhash64("uid"), size).alias("users"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """Summaries of the same day as one; users in several of them count once."""
    return sketches.groupBy("day").agg(F.hll_union_agg("users").alias("users"))


def active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimated users of the ``days`` calendar days up to each day, and of all days so far, from stored summaries."""
    order = Window.orderBy(F.unix_date("day"))  # a row for each day
    week = F.hll_union_agg("users").over(order.rangeBetween(1 - days, 0))
    return sketches.select("day", F.hll_sketch_estimate(week).alias(f"users_{days}_days"),
                           F.hll_sketch_estimate(F.hll_union_agg("users").over(order)).alias("users_to_date"))


def delivery_delay(clicks: DataFrame, late_after: str = "10 minutes", accuracy: int = 1000) -> DataFrame:
    """How long click events take to arrive, per UTC hour of arrival.

    ``delay`` is message time minus event time in seconds (negative when a
    client clock runs ahead). Per hour: ``events``, approximate median and
    99th percentile delay, and ``late_events`` arriving more than
    ``late_after`` after they happened, the events a watermark of that size
    would drop. Use it to choose the watermark of event-time windows.
    """
    delay = (F.unix_micros("msg_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    limit = F.lit(_interval_seconds(late_after))
    q = F.percentile_approx("delay", [0.5, 0.99], accuracy)
    return (
        clicks.where(F.col("event_time").isNotNull())
        .select(F.window("msg_time", "1 hour")["start"].alias("hour"), delay.alias("delay"))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("events"), q.alias("q"), F.count_if(F.col("delay") > limit).alias("late_events"))
        .select("hour", "events", F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p99_delay_s"), "late_events")
    )


def _interval_seconds(text: str) -> float:
    """Seconds in a duration such as ``"10 minutes"`` or ``"30 seconds"``."""
    amount, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(amount) * scale

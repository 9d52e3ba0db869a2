"""Key-value order records, typed order fields and formula columns.

Order messages are ``k=v`` pairs joined by ``&`` (see
:mod:`eventide.functions.kv` for the parsing rules). Jobs parse each record
once into an ``attrs`` map and lift the attributes they need to typed
columns. Formulas are Spark SQL expressions over named variables bound to
attributes read as doubles; they are trusted job configuration, never taken
from record contents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import parse_double, parse_int, parse_long
from eventide.functions.kv import map_of_pairs, well_formed_pairs
from eventide.functions.once import computed_once
from eventide.functions.time import day_label, minute_label, order_timestamp

# The formula the order job evaluates per record, and its display text.
ORDER_FORMULA = "a+b*c"
ORDER_VARIABLES = {"a": "a", "b": "b", "c": "c"}

_PARSERS = {
    "bigint": parse_long,
    "long": parse_long,
    "int": parse_int,
    "integer": parse_int,
    "double": parse_double,
    "string": lambda c: c,
}


def non_empty(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop null and zero-length messages; white-space-only ones stay."""
    return df.where(F.length(value) > 0)


def kv_records(df: DataFrame, value: str = "value", attrs: str = "attrs") -> DataFrame:
    """Add the ``attrs`` map of each record's public, well-formed attributes,
    computed once per row (records without repeated keys skip the sort)."""
    pairs = computed_once(df, _pairs=well_formed_pairs(F.col(value)))
    mapped = computed_once(pairs, **{attrs: map_of_pairs(F.col("_pairs"), F.col(value))})
    return mapped.drop("_pairs")


def attribute(attrs: str, key: str) -> Column:
    """The raw text of one attribute; null when absent."""
    return F.try_element_at(F.col(attrs), F.lit(key))


def typed_attribute(attrs: str, key: str, type_name: str) -> Column:
    """One attribute parsed as ``type_name`` (``bigint``, ``int``, ``double``
    or ``string``); null when absent or not a number of that type. Numbers
    may carry surrounding white space; strings are kept verbatim."""
    return _PARSERS[type_name.lower()](attribute(attrs, key))


def select_fields(df: DataFrame, fields: Mapping[str, str], attrs: str = "attrs",
                  names: Mapping[str, str] | None = None) -> DataFrame:
    """Lift map entries to typed columns: ``{key: type}``; output names
    default to the keys (``names`` renames)."""
    names = names or {}
    return df.withColumns({names.get(key, key): typed_attribute(attrs, key, t) for key, t in fields.items()})


def with_time_parts(df: DataFrame, attrs: str = "attrs", key: str = "orderdate") -> DataFrame:
    """Add ``ftime`` (the raw text), ``order_ts`` (first 19 characters parsed
    as ``yyyy-MM-dd HH:mm:ss``), ``day`` (``yyyyMMdd``) and ``hour`` (``HH:mm``)."""
    ftime = attribute(attrs, key)
    with_ts = df.withColumns({"ftime": ftime, "order_ts": order_timestamp(ftime)})
    return with_ts.withColumns({"day": day_label(F.col("order_ts")), "hour": minute_label(F.col("order_ts"))})


def order_summary(df: DataFrame, attrs: str = "attrs") -> DataFrame:
    """Seven-column summary of payment records (those whose ``orderid`` is a
    64-bit integer): day, hour, orderid, memberid, platform (``ordersrc``),
    iamount and orderamount."""
    timed = with_time_parts(df, attrs)
    typed = select_fields(
        timed,
        {"orderid": "bigint", "memberid": "bigint", "ordersrc": "string", "iamount": "double", "orderamount": "double"},
        attrs,
        names={"ordersrc": "platform"},
    )
    return typed.where(F.col("orderid").isNotNull())


def daily_amounts(summary: DataFrame) -> DataFrame:
    """Orders and summed order amounts per day label and platform."""
    return summary.groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("orderamount").alias("amount")
    )


def member_amounts(summary: DataFrame) -> DataFrame:
    """Orders and summed order amounts per member and day label; null members and days are groups."""
    return summary.groupBy("memberid", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("orderamount").alias("amount")
    )


def bind_variables(df: DataFrame, variables: Mapping[str, str], attrs: str = "attrs") -> DataFrame:
    """Add one double column per formula variable, bound to an attribute."""
    return df.withColumns({var: typed_attribute(attrs, key, "double") for var, key in variables.items()})


def formula_column(df: DataFrame, name: str, formula: str) -> DataFrame:
    """Add ``name`` = ``formula``, a Spark SQL expression over ``df``'s columns.

    Arithmetic follows the usual precedence with true division; dividing by
    zero gives null and nulls propagate. The expression is analysed with ANSI
    arithmetic off so that division by zero yields null instead of failing
    the job (the session setting is restored at once).
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        out = df.withColumn(name, F.expr(formula))
        out.schema
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    return out


def with_formula(df: DataFrame, name: str, formula: str, variables: Mapping[str, str], attrs: str = "attrs") -> DataFrame:
    """Bind ``variables`` ({variable: attribute}) as doubles and add ``name`` =
    ``formula``. Boolean formulas (comparisons, ``and``, ``in``) and functions
    such as ``greatest`` and ``round`` work the same way."""
    return formula_column(bind_variables(df, variables, attrs), name, formula)


def with_serial(df: DataFrame, attrs: str = "attrs") -> DataFrame:
    """Add ``serial_no``: attribute ``no`` as a 64-bit integer, else null."""
    return df.withColumn("serial_no", typed_attribute(attrs, "no", "bigint"))


def formula_results(df: DataFrame, formula: str = ORDER_FORMULA,
                    variables: Mapping[str, str] = ORDER_VARIABLES, attrs: str = "attrs",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Audit rows of the order job for records with a serial number: the
    columns ``keep``, ``ftime`` (orderdate text), ``serial_no``, ``express`` (formula text) and
    ``result`` (double)."""
    rows = with_formula(with_serial(df, attrs), "result", formula, variables, attrs)
    return rows.where(F.col("serial_no").isNotNull()).select(
        *keep,
        attribute(attrs, "orderdate").alias("ftime"),
        "serial_no",
        F.lit(formula).alias("express"),
        F.col("result").cast("double").alias("result"),
    )


def audit_table_rows(results: DataFrame) -> DataFrame:
    """Coerce audit rows to the SQL table's column types: ``serialNo INT``
    and ``result DECIMAL(10,0)`` (rounded half away from zero, null on
    overflow)."""
    return results.select(
        "ftime",
        F.col("serial_no").try_cast("int").alias("serialNo"),
        "express",
        F.col("result").try_cast("decimal(10,0)").alias("result"),
    )


def report_lines(results: DataFrame) -> DataFrame:
    """Tab-separated report line per audit row with the result to two
    decimals; null fields are written as ``null``."""
    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit("null"))

    amount = F.when(F.col("result").isNotNull(), F.format_string("%.2f", F.col("result").cast("double")))
    return results.select(
        F.concat_ws("\t", text(F.col("ftime")), text(F.col("serial_no").cast("string")),
                    text(F.col("express")), text(amount)).alias("line")
    )


def payment_orders(log: DataFrame) -> DataFrame:
    """Order records with an integer ``orderid``, with their member, payment status and amount."""
    records = kv_records(non_empty(log.select("msg_time", "msg_partition", "msg_offset", "value")))
    fields = {"orderid": "bigint", "memberid": "bigint", "paymentstatus": "int", "orderamount": "double"}
    return select_fields(records, fields).where(F.col("orderid").isNotNull()).select(
        "orderid", "msg_time", "msg_partition", "msg_offset", "memberid", "paymentstatus", "orderamount")


def newest_orders(records: DataFrame) -> DataFrame:
    """The newest record of each order, taken whole: by time, then partition, then offset."""
    row = F.struct(*[c for c in records.columns if c != "orderid"])  # starts with time, partition and offset
    return records.groupBy("orderid").agg(F.max(row).alias("row")).select("orderid", "row.*")


def member_values(orders: DataFrame) -> DataFrame:
    """Last order, number of orders and summed amount of each member; ``orders`` has a row for each order."""
    return orders.where(F.col("memberid").isNotNull()).groupBy("memberid").agg(
        F.max("msg_time").alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.round(F.coalesce(F.sum("orderamount"), F.lit(0.0)), 2).alias("amount"))


def rated_members(members: DataFrame, ratings: int = 5) -> DataFrame:
    """Members rated 1 to ``ratings`` by how recently, how often and for how much they ordered.

    A rating rests on the share of members with a smaller value, so equal values
    get equal ratings. ``members`` is read several times; store it before.
    """
    total, rated = members.count(), members
    values = {"recency": F.unix_micros("last_order"), "frequency": F.col("orders"), "spend": F.col("amount")}
    for name, value in values.items():
        smaller = _smaller(members.select(value.alias("value")))
        rating = (1 + F.floor(ratings * F.col("smaller") / F.lit(max(total, 1)))).cast("int")
        rated = rated.withColumn("value", value).join(smaller.select("value", rating.alias(name)), "value").drop("value")
    return rated.select("memberid", "last_order", "orders", "amount", "recency", "frequency", "spend")


def _smaller(rows: DataFrame, ranges: int = 200) -> DataFrame:
    """For each distinct ``value``, how many rows have a smaller one.

    Rows are counted within ranges of values and then over the ranges, so no task
    has to order them all.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("value", shares)).first()[0] or [0]
    part = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut < F.col("value")))
    times = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n")).withColumn("part", part)
    until = lambda order: F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = times.groupBy("part").agg(F.sum("n").alias("n")).select("part", until(Window.orderBy("part")).alias("earlier"))
    within = until(Window.partitionBy("part").orderBy("value")).alias("within")
    return times.select("part", "value", within).join(earlier, "part").select(
        "value", (F.col("within") + F.col("earlier")).alias("smaller"))

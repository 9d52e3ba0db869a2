from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions import parse_double, parse_float32, parse_long, split_fields
from eventide.functions.kv import attribute_map
from eventide.functions.time import day_label, minute_label, order_timestamp


def java_split(s, sep):
    """Plain-Python model of Java's String.split with a literal separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def kv_model(s):
    """Plain-Python model of the key-value record rules."""
    out = {}
    for seg in s.split("&"):
        if seg.startswith("__"):
            continue
        parts = java_split(seg, "=")
        if len(parts) == 2:
            out[parts[0]] = parts[1]
    return out


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_split_cases(spark):
    cases = {"a,,b,a,,": ["a", "", "b", "a"], ",,": [], "": [""], ",a": ["", "a"], "a": ["a"]}
    rows = one_column(spark, list(cases)).select("value", split_fields(F.col("value"), ",").alias("f")).collect()
    assert {r.value: r.f for r in rows} == cases
    assert one_column(spark, [None]).select(split_fields(F.col("value"), ",")).first()[0] is None


def test_split_pipe_is_literal(spark):
    row = one_column(spark, ["p|1||2|"]).select(split_fields(F.col("value"), "|").alias("f")).first()
    assert row.f == ["p", "1", "", "2"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="a,\n ", max_size=6), min_size=1, max_size=80))
def test_split_matches_java_model(spark, values):
    rows = one_column(spark, values).select("value", split_fields(F.col("value"), ",").alias("f")).collect()
    for r in rows:
        assert r.f == java_split(r.value, ","), r.value


def test_kv_cases(spark):
    cases = {
        "a=1&&b=2": {"a": "1", "b": "2"},
        "a=1&a=2": {"a": "2"},
        "a=1&a=": {"a": "1"},
        "a=1=": {"a": "1"},
        "a": {}, "a=": {}, "=": {}, "a==1": {}, "a=1=2": {}, "": {},
        "=v": {"": "v"},
        "__a=1&_b=2": {"_b": "2"},
        "a=x%20y+z": {"a": "x%20y+z"},
        "A=1&a=2": {"A": "1", "a": "2"},
    }
    rows = one_column(spark, list(cases)).select("value", attribute_map(F.col("value")).alias("m")).collect()
    assert {r.value: r.m for r in rows} == cases


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab=&_", max_size=12), min_size=1, max_size=80))
def test_kv_matches_model(spark, values):
    rows = one_column(spark, values).select("value", attribute_map(F.col("value")).alias("m")).collect()
    for r in rows:
        assert r.m == kv_model(r.value), r.value


def test_number_parsing(spark):
    values = [" 4 ", "\t7.5", "4.644760e0", "2d", "NaN", "Infinity", "1e50", "", "x", "-0.5", ".5", "5."]
    rows = one_column(spark, values).select(
        "value", parse_float32(F.col("value")).alias("f"), parse_double(F.col("value")).alias("d"),
        parse_long(F.col("value")).alias("n")).collect()
    got = {r.value: (r.f, r.d, r.n) for r in rows}
    assert got[" 4 "] == (4.0, 4.0, 4)
    assert got["\t7.5"][1] == 7.5
    assert got["4.644760e0"][1] == 4.64476
    for bad in ["2d", "NaN", "Infinity", "", "x"]:
        assert got[bad] == (None, None, None)
    assert got["1e50"][0] is None and got["1e50"][1] == 1e50
    assert got["-0.5"][1] == -0.5 and got[".5"][1] == 0.5 and got["5."][1] == 5.0


def test_order_time(spark):
    values = ["2024-03-06 16:19:55.055", "2024-02-30 00:00:00", "2024-03-06 16:19", None, "x"]
    df = one_column(spark, values).select("value", order_timestamp(F.col("value")).alias("ts"))
    rows = {r.value: r for r in df.select("value", "ts", day_label(F.col("ts")).alias("d"),
                                          minute_label(F.col("ts")).alias("h")).collect()}
    assert (rows["2024-03-06 16:19:55.055"].d, rows["2024-03-06 16:19:55.055"].h) == ("20240306", "16:19")
    assert rows["2024-02-30 00:00:00"].ts is None and rows["2024-02-30 00:00:00"].d is None
    assert rows["2024-03-06 16:19"].ts is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab=&_", max_size=12), min_size=1, max_size=80))
def test_kv_records_match_model(spark, values):
    from eventide.operators.orders import kv_records

    rows = kv_records(one_column(spark, values)).collect()
    for r in rows:
        assert r.attrs == kv_model(r.value), r.value


def behavior_model(value):
    """Plain-Python model of a behaviour message: (page_id, score) or None."""
    import re

    import numpy as np

    if value is None:
        return None
    fields = java_split(value, "|")
    if len(fields) < 4:
        return None
    nums = []
    for f in fields[1:4]:
        if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", f):
            return None
        x = np.float32(float(f.strip()))
        if not np.isfinite(x):
            return None
        nums.append(float(x))
    return fields[0], 0.8 * nums[0] + 0.8 * nums[1] + nums[2]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet="p1.|e- x", max_size=14),
    st.builds(lambda p, a, b, c, tail: f"{p}|{a}|{b}|{c}{tail}",
              st.text(alphabet="pgA", max_size=3),
              st.sampled_from(["1", " 2 ", "3.5", "4e0", "x", "", "-1"]),
              st.floats(0, 5, allow_nan=False).map(lambda v: f"{v:.5f}"),
              st.sampled_from(["1", "0", "-1", " 1", "1e1"]),
              st.sampled_from(["", "|", "|x", "||"]))), min_size=1, max_size=60))
def test_behavior_parse_matches_model(spark, values):
    from eventide.operators.behavior import parse_behavior, score_events

    rows = score_events(parse_behavior(one_column(spark, values))).collect()
    for r in rows:
        expected = behavior_model(r.value)
        if expected is None:
            assert r.error is not None, r.value
        else:
            assert r.error is None and r.page_id == expected[0], r.value
            assert abs(r.score - expected[1]) <= 1e-9 * max(1.0, abs(expected[1])), r.value


def test_only_whole_json_values_are_valid(spark):
    """Text after the object, a second object, an extra brace and a repeated key (all made up) are rejected."""
    from pyspark.sql import functions as F

    from eventide.functions.json import parse_payload

    rows = ['{"a":1}', ' {"a":1} ', '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}}', '{"a":1}]', '{"a":1,"a":2}', "", None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i INT, value STRING")
    valid = df.where(parse_payload(F.col("value")).isNotNull()).orderBy("i").collect()
    assert [r.i for r in valid] == [0, 1]

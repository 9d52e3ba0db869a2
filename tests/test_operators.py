import datetime as dt
from decimal import Decimal

import pytest

from eventide.operators import behavior, clicks, orders
from eventide.sources.feeds import distinct_records

FEED = "msg_partition int, msg_offset long, value string, msg_time timestamp"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def feed(spark, values):
    rows = [(0, i, v, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED)


def test_behavior_scores_and_errors(spark):
    values = ["page7|2|3.0|1", "page9|5|2.5|-1", "page7|1|0.0|-1", "page3|1|1.5|0|x", "page7|2",
              "page7|two|1.0|0", None, "", "|1|1|1", "p| 4 |3.15|-1", "p|1||0", "P|1|4.644760e0|-1|"]
    parsed = behavior.score_events(behavior.parse_behavior(feed(spark, values)))
    rows = {r.msg_offset: r for r in parsed.collect()}
    assert rows[0].score == pytest.approx(5.0) and rows[1].score == pytest.approx(5.0)
    assert rows[2].score == pytest.approx(-0.2) and rows[3].score == pytest.approx(2.0)
    assert [rows[i].error is not None for i in (4, 5, 6, 7, 10)] == [True] * 5
    assert rows[8].page_id == "" and rows[8].error is None
    assert rows[9].clicks == 4.0 and rows[11].page_id == "P"
    # The float step is kept: fields are widened from 32-bit floats.
    assert rows[9].score == 0.8 * float(__import__("numpy").float32(4.0)) + 0.8 * float(
        __import__("numpy").float32(3.15)) - 1.0


def test_page_totals_seed_and_top(spark):
    values = ["page7|2|3.0|1", "page9|5|2.5|-1", "page7|1|0.0|-1", "page3|1|1.5|0|x"]
    scores = behavior.score_events(behavior.parse_behavior(feed(spark, values))).where("error is null")
    seed = spark.createDataFrame([("page1", 0.0), ("PAGE7", None)], "page_id string, popularity double")
    top = behavior.top_pages(behavior.page_totals(scores, seed), 10).collect()
    assert [(r.rank, r.page_id) for r in top] == [(1, "page9"), (2, "page7"), (3, "page3"), (4, "PAGE7"), (5, "page1")]
    assert top[1].popularity == pytest.approx(4.8)


def test_distinct_records_counts_copies_once(spark):
    df = feed(spark, ["page7|2|3.0|1", "page7|2|3.0|1"]).union(feed(spark, ["page7|2|3.0|1"]))
    assert distinct_records(df).count() == 2


def test_daily_top_pages_limits_each_day(spark):
    rows = [(0, i, f"page{i % 13}|1|1|0", T0 + dt.timedelta(hours=i)) for i in range(60)]
    scored = behavior.score_events(behavior.parse_behavior(spark.createDataFrame(rows, FEED)))
    out = behavior.daily_top_pages(scored.where("error is null")).collect()
    per_day = {}
    for r in out:
        per_day.setdefault(r.day, []).append(r)
    assert all(len(v) == 10 for v in per_day.values())
    first = sorted(per_day[dt.date(2026, 3, 1)], key=lambda r: r.rank)
    assert [r.rank for r in first] == list(range(1, 11))
    assert first[0].popularity >= first[-1].popularity


def test_click_parsing(spark):
    # Made-up click payloads for the test, including malformed ones.
    values = ['{"uid":"u1","event_time":"1704067200000","os_type":"Android","click_count":3}',
              '{"uid":"u1","event_time":"1704067200200","os_type":"Android","click_count":4.0}',
              '{"uid":"U1","click_count":0}', '{"uid":"u1","click_count":"2"}', '{"uid":"u2"}', "not json",
              '{"uid":7,"click_count":1}', '{"uid":"u3","click_count":-2.7,"event_time":1704067200000}',
              '{"uid":"u4","click_count":"n/a"}', '{"uid":"u5","click_count":null}', None, "",
              '{"uid":"u6","click_count":1,"os_type":"\\u9e3f"}', '{"uid":"u7","click_count":true}']
    parsed = clicks.parse_clicks(feed(spark, values).select("msg_partition", "msg_offset", "value"))
    rows = {r.msg_offset: r for r in parsed.collect()}
    assert rows[0].click_count == 3 and rows[0].event_time == dt.datetime(2024, 1, 1)
    assert rows[1].click_count == 4 and rows[2].uid == "U1" and rows[3].click_count == 2
    assert rows[7].click_count == -2 and rows[7].event_time == dt.datetime(2024, 1, 1)
    assert rows[12].os_type == "鸿" and rows[2].os_type is None
    for bad in (4, 5, 6, 8, 9, 10, 11, 13):
        assert rows[bad].error is not None and rows[bad].uid is None, bad
    totals = {r.uid: (r.clicks, r.events) for r in clicks.clicks_per_user(parsed.where("error is null")).collect()}
    assert totals["u1"] == (9, 3) and totals["U1"] == (0, 1)


def test_order_formula_job(spark):
    values = ["__src=x&paymentstatus=0&a=21&b=3&c=41&&orderdate=2024-01-01 00:00:07&no=7",
              "a=1&b=2&c=3&orderdate=2024-01-01 00:00:07", "a=x&b=1&c=1&no=8", "a=2.5&b=0&c=0&no= 9 ",
              "a=-2.5&b=0&c=1&no=10", "a=1e10&b=0&c=0&no=11", "a=1&no=1.5"]
    records = orders.kv_records(orders.non_empty(feed(spark, values)))
    res = orders.formula_results(records)
    lines = {r.line for r in orders.report_lines(res).collect()}
    assert "2024-01-01 00:00:07\t7\ta+b*c\t144.00" in lines
    assert "null\t8\ta+b*c\tnull" in lines
    audit = {r.serialNo: r.result for r in orders.audit_table_rows(res).collect()}
    assert audit == {7: Decimal(144), 8: None, 9: Decimal(3), 10: Decimal(-3), 11: None}


def test_formula_semantics(spark):
    df = spark.createDataFrame([("a=2.2&b=2&c=3&d=3&e=1",), ("a=1&b=0&c=1&d=1&e=0",)], "value string")
    recs = orders.kv_records(df)
    out = orders.with_formula(recs, "f", "a+b*c-d/e", {k: k for k in "abcde"})
    got = [r.f for r in out.collect()]
    assert got[0] == pytest.approx(5.2) and got[1] is None
    flags = orders.with_formula(recs, "flag", "a > 2 and b in (1, 2)", {k: k for k in "abc"}).collect()
    assert [r.flag for r in flags] == [True, False]
    fn = orders.formula_column(orders.bind_variables(recs, {"a": "a", "b": "b", "c": "c"}), "t", "greatest(a, b, c)")
    fn = orders.formula_column(fn, "q", "round(c / 4, 1)")
    assert [(r.t, r.q) for r in fn.collect()] == [(3.0, 0.8), (1.0, 0.3)]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_order_summary_and_time(spark):
    values = ["orderid=5&memberid=9&orderdate=2026-03-06 16:19:55.055&ordersrc=app&iamount=1&orderamount= 2.5",
              "orderid=x&orderdate=2026-03-06 16:19:55", "orderid=6&orderdate=2026-02-30 00:00:00"]
    summary = orders.order_summary(orders.kv_records(feed(spark, values))).collect()
    assert [(r.orderid, r.day, r.hour, r.platform, r.orderamount) for r in summary] == [
        (5, "20260306", "16:19", "app", 2.5), (6, None, None, None, None)]


def test_bad_record_policies(spark):
    df = feed(spark, ["page7|2|3.0|1", "page7|2"])
    assert behavior.parse_behavior(df, on_error="keep").count() == 2
    assert behavior.parse_behavior(df, on_error="drop").count() == 1
    with pytest.raises(Exception, match="bad record"):
        behavior.parse_behavior(df, on_error="fail").collect()
    assert behavior.parse_behavior(feed(spark, ["page7|2|3.0|1"]), on_error="fail").count() == 1


def test_opening_totals(spark):
    totals = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    seed = spark.createDataFrame([("b", None), ("c", -1.0)], "k string, v double")
    got = {r.k: r.v for r in behavior.with_opening_totals(totals, seed, "k", "v").collect()}
    assert got == {"a": 1.0, "b": 2.0, "c": -1.0}

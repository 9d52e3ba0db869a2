"""The physical plans have the shape the jobs are designed for."""

import pytest
from pyspark.sql import functions as F

from eventide.operators import clicks as ops
from eventide.plans import behavior


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_top_pages_is_a_top_k_not_a_sort(spark, base):
    plan = plan_text(behavior.top_pages(spark, base))
    assert "TakeOrderedAndProject" in plan


def test_per_day_top_k_is_limited_before_the_shuffle(spark, base):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(behavior.daily_top_pages(spark, base))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_aggregations_combine_before_the_shuffle(spark, base):
    plan = plan_text(behavior.page_totals_with_seed(spark, base))
    assert "partial_sum" in plan


def test_sessions_and_retention(spark):
    # Clicks made up for the test: two visits, the first across midnight, with a gap of exactly 30 minutes.
    rows = [("a", "2024-01-01 23:40:00", 1), ("a", "2024-01-02 00:10:00", 2), ("a", "2024-01-02 00:10:00", 3),
            ("a", "2024-01-02 00:40:01", 4), ("b", "2024-01-02 00:00:00", 5), ("b", None, 6)]
    df = spark.createDataFrame(rows, "uid string, t string, click_count int")
    df = df.withColumn("event_time", F.to_timestamp("t"))
    found = ops.user_sessions(df).selectExpr("uid", "string(session_start)", "string(session_end)", "events", "clicks")
    assert sorted(map(tuple, found.collect())) == [
        ("a", "2024-01-01 23:40:00", "2024-01-02 00:10:00", 3, 6), ("a", "2024-01-02 00:40:01", "2024-01-02 00:40:01", 1, 4),
        ("b", "2024-01-02 00:00:00", "2024-01-02 00:00:00", 1, 5)]
    kept = ops.retention(df.select("uid", F.to_date("event_time").alias("day")))
    assert sorted((str(r.first_day), str(r.day), r.users) for r in kept.collect()) == [
        ("2024-01-01", "2024-01-01", 1), ("2024-01-01", "2024-01-02", 1), ("2024-01-02", "2024-01-02", 1)]

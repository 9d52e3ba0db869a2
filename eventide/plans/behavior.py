"""Page behaviour jobs over ``behavior_log`` and ``page_seed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import behavior as ops
from eventide.operators.clustering import assign_clusters, centre_literal, fit_clusters, ordered_centres, refine_centres
from eventide.plans import table
from eventide.session import scratch_path
from eventide.sources.feeds import distinct_records
from eventide.sources.sinks import VALID, write_quarantined

EVENT_COLUMNS = ["msg_partition", "msg_offset", "page_id", "clicks", "stay_minutes", "vote", "msg_time"]
REJECT_COLUMNS = ["msg_partition", "msg_offset", "value", "error"]


def parsed_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct behaviour record, parsed, with its ``error`` (null when
    valid); only rejects keep their text, so that of valid rows isn't shuffled."""
    log = table(spark, base, "behavior_log").select("msg_partition", "msg_offset", "value", "msg_time")
    parsed = ops.parse_behavior(log)
    return distinct_records(parsed.withColumn("value", F.when(F.col("error").isNotNull(), F.col("value"))))


def scored_behavior(spark: SparkSession, base: str) -> DataFrame:
    """Valid distinct behaviour records with their score.

    Parsing runs before de-duplication, so the shuffle carries typed fields
    rather than payload text, and copies are first collapsed inside each task.
    """
    log = table(spark, base, "behavior_log").select("msg_partition", "msg_offset", "value", "msg_time")
    parsed = ops.parse_behavior(log).where(F.col("error").isNull())
    scored = ops.score_events(parsed).select("msg_partition", "msg_offset", "page_id", "score", "msg_time")
    return distinct_records(scored)


def ingest_behavior(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Parse the behaviour feed once, write valid events and rejects (with
    their reason) as the two partitions of ``target``, and return that table."""
    return write_quarantined(parsed_behavior(spark, base).select(*EVENT_COLUMNS, "value", "error"), target)


def behavior_events(spark: SparkSession, base: str) -> DataFrame:
    """Typed behaviour rows; rejects go to a quarantine partition beside them."""
    written = ingest_behavior(spark, base, scratch_path(spark, "behavior-ingest"))
    return written.where(F.col("status") == VALID).select(*EVENT_COLUMNS)


def behavior_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Behaviour records that do not parse, with raw text and reason."""
    return parsed_behavior(spark, base).where(F.col("error").isNotNull()).select(*REJECT_COLUMNS)


def behavior_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score of every valid behaviour record."""
    return scored_behavior(spark, base)


def page_totals_with_seed(spark: SparkSession, base: str) -> DataFrame:
    """Popularity of every seen or seeded page: scores plus opening totals."""
    seed = table(spark, base, "page_seed")
    return ops.page_totals(scored_behavior(spark, base), seed)


def top_pages(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most popular pages over the whole feed plus opening totals."""
    return ops.top_pages(page_totals_with_seed(spark, base), k)


def hourly_page_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Popularity and event count per page and UTC hour of arrival."""
    return ops.hourly_popularity(scored_behavior(spark, base))


def daily_top_pages(spark: SparkSession, base: str) -> DataFrame:
    """Top ten pages of each UTC day of message time."""
    return ops.daily_top_pages(scored_behavior(spark, base))


def page_score_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per page."""
    return ops.score_quantiles(scored_behavior(spark, base))


def page_behavior_segments(spark: SparkSession, base: str) -> DataFrame:
    """Pages in two segments by their mean clicks, stay and vote; each page counts once, however often it is seen."""
    events = parsed_behavior(spark, base).where(F.col("error").isNull())
    path = scratch_path(spark, "page-profiles")
    ops.page_profiles(events).write.parquet(path)
    pages = spark.read.parquet(path)
    if pages.isEmpty():
        centres = []
    else:
        centres = ordered_centres(refine_centres(pages, fit_clusters(pages).clusterCenters()))
    center = F.get(centre_literal(centres), F.col("cluster")).alias("center")
    return assign_clusters(pages, centres).select("page_id", "events", "features", "cluster", center)

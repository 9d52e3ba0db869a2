"""Command-line entry points: ``python -m eventide <command> ...``.

``run`` executes any batch job of :mod:`eventide.plans` over a landing
folder; the other commands start the streaming jobs (from a folder of
arriving feed files or from Kafka) and the k-means job over text files.
Streaming commands keep running until stopped, or with ``--available-now``
process what has arrived and exit; a restart with the same ``--checkpoint``
resumes where the job stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from eventide.operators import clustering
from eventide.operators.orders import ORDER_FORMULA
from eventide.plans import behavior, clicks, orders, text
from eventide.plans import clustering as clustering_plans
from eventide.session import use_utc
from eventide.sources.files import read_lines, stream_feed, stream_lines, stream_topics
from eventide.sources.sinks import write_lines
from eventide.streaming import clicks as sclicks
from eventide.streaming import orders as sorders
from eventide.streaming import popularity as spop
from eventide.streaming import text as stext

JOB_MODULES = (behavior, clicks, orders, text, clustering_plans)


def batch_jobs() -> dict:
    """Every batch job: public functions of the plan modules taking (spark, base)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_base = [p.name for p in params[:2]] == ["spark", "base"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and not name.startswith("_") and takes_base and rest_optional
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                jobs[name] = fn
    return jobs


def _feed(spark: SparkSession, args, topics: bool = False) -> DataFrame:
    if args.brokers:
        return stream_topics(spark, args.brokers, args.topic)
    return stream_feed(spark, args.feed_dir, topics=topics)


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide")
    parser.add_argument("--master", help="Spark master (default: as configured, else local[*])")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run a batch job over a landing folder")
    run.add_argument("job", choices=sorted(batch_jobs()))
    run.add_argument("base", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet here (else print it)")
    run.add_argument("--show", type=int, default=20)

    def streaming(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--feed-dir", help="folder where feed files arrive")
        p.add_argument("--brokers", help="Kafka bootstrap servers (instead of --feed-dir)")
        p.add_argument("--topic", help="Kafka topic(s), comma-separated")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--every", default="5 seconds", help="trigger interval")
        p.add_argument("--available-now", action="store_true", help="process what has arrived, then exit")
        return p

    board = streaming("leaderboard", "top pages after every batch")
    board.add_argument("--seed", help="Parquet table of opening totals (page_id, popularity)")
    board.add_argument("--out", required=True)
    board.add_argument("--rejects", required=True)
    board.add_argument("--k", type=int, default=10)

    audit = streaming("order-audit", "formula audit rows of order records")
    audit.add_argument("--jdbc-url")
    audit.add_argument("--table", default="compute")
    audit.add_argument("--out", help="Parquet table instead of JDBC")
    audit.add_argument("--rejects", required=True)
    audit.add_argument("--formula", default=ORDER_FORMULA)

    counters = streaming("click-counters", "replay-safe per-user click counters")
    counters.add_argument("--deltas", required=True)
    counters.add_argument("--rejects", required=True)

    topic_words = streaming("topic-words", "space-separated token counts per batch")
    topic_words.add_argument("--out", required=True)

    relay = streaming("relay", "tag messages and republish them to another topic")
    relay.add_argument("--source-topic", required=True)
    relay.add_argument("--target-topic", required=True)
    relay.add_argument("--target-folder", help="folder instead of Kafka")
    relay.add_argument("--suffix", default="--read")

    words = sub.add_parser("file-words", help="comma-separated token counts per arriving file")
    words.add_argument("--landing", required=True)
    words.add_argument("--out", required=True)
    words.add_argument("--checkpoint", required=True)
    words.add_argument("--available-now", action="store_true")
    words.add_argument("--every", default="5 seconds")

    kmeans = sub.add_parser("kmeans", help="cluster lines of numbers from text files")
    kmeans.add_argument("--lines", required=True, help="text files, one point per line")
    kmeans.add_argument("--k", type=int, default=2)
    kmeans.add_argument("--max-iter", type=int, default=20)
    kmeans.add_argument("--seed", type=int, default=clustering.DEFAULT_SEED)
    kmeans.add_argument("--out", required=True, help="assignment lines: the line, a space, the cluster")
    kmeans.add_argument("--ids-only", action="store_true", help="write only the cluster numbers")

    args = parser.parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"eventide-{args.command}")
        if args.master or not SparkConf().contains("spark.master"):
            builder = builder.master(args.master or "local[*]")
        spark = builder.getOrCreate()
    use_utc(spark)
    every = None if getattr(args, "available_now", False) else getattr(args, "every", None)
    now = getattr(args, "available_now", False)

    if args.command == "run":
        result = batch_jobs()[args.job](spark, args.base)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "leaderboard":
        feed = _feed(spark, args)
        seed = spark.read.parquet(args.seed) if args.seed else None
        _wait(spop.start_leaderboard(feed, seed, args.out, f"{args.checkpoint}/board", args.k, now, every),
              spop.start_rejects(feed, args.rejects, f"{args.checkpoint}/rejects", now, every))
    elif args.command == "order-audit":
        feed = _feed(spark, args)
        append = sorders.jdbc_table(args.jdbc_url, args.table) if args.jdbc_url else sorders.folder_table(args.out)
        _wait(sorders.start_formula_audit(feed, append, f"{args.checkpoint}/audit", args.formula, now, every),
              sorders.start_order_rejects(feed, args.rejects, f"{args.checkpoint}/rejects", now, every))
    elif args.command == "click-counters":
        feed = _feed(spark, args)
        _wait(sclicks.start_click_counters(feed, args.deltas, f"{args.checkpoint}/counters", now, every),
              sclicks.start_click_rejects(feed, args.rejects, f"{args.checkpoint}/rejects", now, every))
    elif args.command == "topic-words":
        _wait(stext.start_topic_word_counts(_feed(spark, args, topics=True), args.out, args.checkpoint,
                                            available_now=now, every=every))
    elif args.command == "relay":
        _wait(stext.start_relay(_feed(spark, args, topics=True), args.source_topic, args.target_topic,
                                args.checkpoint, args.suffix, servers=args.brokers, folder=args.target_folder,
                                available_now=now, every=every))
    elif args.command == "file-words":
        lines = stream_lines(spark, args.landing, 1, root=args.landing)
        _wait(stext.start_file_word_counts(lines, args.out, args.checkpoint, available_now=now, every=every))
    elif args.command == "kmeans":
        points = clustering.parse_points(read_lines(spark, args.lines), on_error="drop")
        model = clustering.fit_clusters(points, k=args.k, max_iter=args.max_iter, seed=args.seed)
        centres = clustering.ordered_centres(clustering.refine_centres(points, model.clusterCenters()))
        for i, c in enumerate(centres):
            print(f"cluster {i}: {c}")
        assigned = clustering.assign_clusters(points, centres)
        print("cost:", clustering.clustering_cost(assigned).first()["cost"])
        write_lines(clustering.assignment_lines(assigned, with_input=not args.ids_only), args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Streams of arriving point files: assignment to fixed centres, and centres that follow the points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import clustering as ops
from eventide.sources.batch_table import BATCH, BatchTable
from eventide.streaming.runner import per_batch, start

KEY = ["file_name", "line_no"]


def start_point_assignment(lines: DataFrame, centres: Sequence[Sequence[float]], out: str, rejects: str,
                           checkpoint: str, available_now: bool = False,
                           every: str | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Assign each valid point line to its nearest centre (``file_name``,
    ``line_no``, ``cluster``) and write invalid lines to ``rejects``.

    Two file-sink queries share the source, each with its own checkpoint
    under ``checkpoint``; both are exactly-once.
    """
    parsed = ops.parse_points(lines.select(*KEY, "value"))
    good = ops.assign_clusters(parsed.where(F.col("error").isNull()), centres).select(*KEY, "cluster")
    bad = parsed.where(F.col("error").isNotNull()).select(*KEY, "value", "error")
    q1 = start(good.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint.rstrip("/") + "/assigned", every, available_now)
    q2 = start(bad.writeStream.outputMode("append").format("parquet").option("path", rejects),
               checkpoint.rstrip("/") + "/rejects", every, available_now)
    return q1, q2


def moving_centres(spark: SparkSession, path: str) -> BatchTable:
    """The history of centres at ``path``: the state of each cluster after each batch."""
    schema = "file_name string, cluster int, points long, weight double, center array<double>"
    return BatchTable(spark, path, schema, lambda rows: rows)


def start_moving_centres(lines: DataFrame, centres: Sequence[Sequence[float]], out: str, checkpoint: str,
                         fade: float = 0.5, available_now: bool = False, every: str | None = None) -> StreamingQuery:
    """Let cluster centres follow arriving points, while older points fade.

    Each batch assigns its points to the nearest centre before it. Then every
    cluster's weight is multiplied by ``fade``, and its centre becomes the weighted
    mean of itself and its new points. ``centres`` are where clusters start, with no
    weight. The state comes from the last stored batch, so a restart goes on from there.
    """
    history = moving_centres(lines.sparkSession, out)

    def move(batch: DataFrame, batch_id: int) -> None:
        last = history.parts(before=batch_id).orderBy(F.desc(BATCH), "cluster").limit(len(centres)).collect()
        state = [(r.weight, r.center) for r in last] or [(0.0, [float(x) for x in c]) for c in centres]
        points = ops.assign_clusters(ops.parse_points(batch, on_error="drop"), [c for _, c in state])
        means = [F.avg(F.col("features")[i]) for i in range(len(state[0][1]))]
        sums = points.groupBy("cluster").agg(F.count(F.lit(1)).alias("points"), F.array(*means).alias("mean"))
        found = {r.cluster: (r.points, r.mean) for r in sums.collect()}  # a row for each cluster
        name, rows = batch.agg(F.max("file_name")).first()[0], []
        for cluster, (weight, centre) in enumerate(state):
            count, mean = found.get(cluster, (0, centre))
            weight *= fade
            if count:
                centre = [(weight * c + count * m) / (weight + count) for c, m in zip(centre, mean, strict=True)]
            rows.append((name, cluster, count, weight + count, centre))
        if name is not None:
            history.write(batch.sparkSession.createDataFrame(rows, history.schema), batch_id)

    return start(per_batch(lines.select(*KEY, "value"), move), checkpoint, every, available_now)

"""Text quality: a kernel classifier on statistics of the bytes and words of a text.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear problem. Tasks add up its normal equations, so one small ridge system
remains however many labelled rows there are; isotonic regression then makes
its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from eventide.llm.bytetext import Rolling, joined, lower, mix, slices, words
from eventide.llm.tables import checkpointed, documents
from eventide.plans import table

_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:'", b"!?", b"|",
    b"#$%&*@^~_=+<>{}[]\\/", bytes(range(128, 256)),
]
_CLASS_OF = np.full(256, len(_CLASSES))
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i
N_STATISTICS = len(_CLASSES) + 8


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    data, bounds = joined(texts)
    n = len(bounds) - 1
    size = np.diff(bounds)
    doc = np.repeat(np.arange(n), size)
    shares = np.bincount(doc * 11 + _CLASS_OF[data], minlength=11 * n).reshape(n, 11)[:, :10] / np.maximum(size, 1)[:, None]
    starts, ends, first = words(data, bounds)
    count, length = np.diff(first), (ends - starts).astype(float)
    owner = np.repeat(np.arange(n), count)
    safe = np.maximum(count, 1)
    mean = np.bincount(owner, length, n) / safe
    spread = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / safe - mean**2, 0))
    last = _CLASS_OF[data[ends - 1]] if len(ends) else np.zeros(0, int)
    marked = np.bincount(owner, last >= 5, n) / safe
    key = mix(Rolling(lower(data))(starts, ends) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, at, times = np.unique(key, return_index=True, return_counts=True)
    top, kinds = np.zeros(n), np.bincount(owner[at], minlength=n)
    np.maximum.at(top, owner[at], times)
    again = np.zeros(n)
    if len(key) > 1:
        same = (key[1:] == key[:-1]) & (owner[1:] == owner[:-1])
        again = np.bincount(owner[1:], same, n)
    return np.column_stack([
        shares, np.log1p(size), np.log1p(count), mean, spread, marked, top / safe, kinds / safe**0.9, again / safe])


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(text: pa.Array) -> pa.Array:
    """Statistics of a text: shares of kinds of characters, word lengths, repetition, size. Null counts as empty."""
    batch = pa.RecordBatch.from_arrays([text], ["text"])
    made = [_statistics(part.column("text")) for part in slices(iter([batch]), "text")]
    flat = np.concatenate(made) if made else np.zeros((0, N_STATISTICS))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * N_STATISTICS, pa.int32()), pa.array(flat.ravel()))


class Model:
    """Standardised statistics, Fourier features, ridge weights and calibration steps."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, size: int, width: float, seed: int):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.turn, self.shift = draw.normal(0, 1 / width, (len(mean), size)), draw.uniform(0, 2 * np.pi, size)
        self.weights, self.steps = np.zeros(size + 1), ([0.0], [0.5])

    def features(self, x: np.ndarray) -> np.ndarray:
        """Fourier features and a constant."""
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.turn + self.shift
        return np.column_stack([np.cos(z) * np.sqrt(2 / len(self.shift)), np.ones(len(x))])

    def scores(self, x: np.ndarray, calibrated: bool = True) -> np.ndarray:
        """Score of each row of statistics."""
        raw = self.features(x) @ self.weights
        return np.interp(raw, *self.steps) if calibrated else raw

    def score(self, column: str, calibrated: bool = True) -> Column:
        """Score of each row's statistics in ``column``."""

        @F.arrow_udf(DoubleType())
        def apply(x: pa.Array) -> pa.Array:
            return pa.array(self.scores(_matrix(x), calibrated))

        return apply(column)


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) if len(x) else np.zeros((0, N_STATISTICS))


def fit(labelled: DataFrame, size: int = 192, width: float = 4.0, ridge: float = 1e-3, seed: int = 11) -> Model:
    """Learn from all rows of (``statistics``, ``label``, ``part``).

    Rows with ``part`` 0 calibrate the scores, the others train them. Without
    labelled rows every score is 0.5.
    """
    train = labelled.where("part <> 0")
    moments = train.select(*(f(F.col("statistics")[i]) for i in range(N_STATISTICS) for f in (F.avg, F.stddev_pop))).first()
    if moments[0] is None:
        return Model(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), size, width, seed)
    model = Model(np.array(moments[0::2]), np.maximum(moments[1::2], 1e-3), size, width, seed)

    def sums(batches):
        total = np.zeros((size + 1, size + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column("statistics")))
            total += z.T @ np.column_stack([z, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = train.select("statistics", "label").mapInArrow(sums, "cell long, value double")
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).collect()  # (size + 1) * (size + 2) rows
    total = np.zeros((size + 1) * (size + 2))
    total[[r.cell for r in cells]] = [r.value for r in cells]
    total = total.reshape(size + 1, size + 2)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * total[-1, -2] * np.eye(size + 1), total[:, -1])

    raw = labelled.where("part = 0").select(F.round(model.score("statistics", False), 3).alias("raw"), "label")
    steps = raw.groupBy(F.greatest(F.least("raw", F.lit(2.0)), F.lit(-2.0)).alias("features")).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))  # 4001 rows at most
    if steps.isEmpty():
        model.steps = ([0.0, 1.0], [0.0, 1.0])
    else:
        fitted = IsotonicRegression(weightCol="weight").fit(steps.coalesce(1))
        model.steps = (fitted.boundaries.toArray(), np.clip(fitted.predictions.toArray(), 0, 1))
    return model


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents outside the held-out fifth.

    ``docs`` has ``doc_id`` and ``statistics``. A fifth is held out by the
    checksum of the id. Where an id is labelled more than once, the mean counts;
    null ids and null labels are left out.
    """
    known = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).where("label is not null")
    rows = docs.where(~held_out()).join(known, "doc_id")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    return fit(rows.select("statistics", F.col("label").cast("double").alias("label"), part.alias("part")))


def held_out() -> Column:
    """Whether a document is kept out of learning; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, 0 to 1, with a prediction at 0.3."""
    found = checkpointed(documents(spark, base).select("doc_id", statistics("text").alias("statistics")))
    score = train_on(found, table(spark, base, "labels")).score("statistics")
    scored = found.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``; all columns stay."""
    model = train_on(docs.select("doc_id", statistics("text").alias("statistics")), labels)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(model.scores(_statistics(part.column("text"))) >= least))
        pa.default_memory_pool().release_unused()  # the worker goes on to other stages

    return docs.mapInArrow(good, docs.schema)

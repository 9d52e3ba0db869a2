"""Nearest vectors by inner product through multi-index hashing.

A learned rotation turns vectors into binary codes whose distance follows the
inner product. Codes are cut into substrings of eight bits, each with an index
of its own: two codes within a Hamming radius must be close in at least one
substring, so probing near values there finds every such code. What lies within
the radius is ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import checkpointed
from eventide.plans import table

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class Codes:
    """Rotation and radius learned from a sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, k: int, recall: float, rounds: int = 30):
        self.longest = longest
        rows = self._lifted(sample)
        self.mean = rows.mean(0)
        width = rows.shape[1]
        bits = min(64, max(8, width // 8 * 8))
        draw = np.random.default_rng(3)
        if width < bits:
            self.turn = draw.normal(size=(width, bits))
        else:
            spread, axes = np.linalg.eigh(np.cov((rows - self.mean).T))
            flat = (rows - self.mean) @ (axes := axes[:, np.argsort(-spread)[:bits]])
            turn = np.linalg.qr(draw.normal(size=(bits, bits)))[0]
            for _ in range(rounds):  # turn the axes towards the corners of a cube, and the corners to the data
                left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0))
                turn = left @ right
            self.turn = axes @ turn
        self.radius = self._radius(sample, k, recall)

    def _lifted(self, x: np.ndarray) -> np.ndarray:
        """One more coordinate makes all lengths equal, so that angles order as inner products do."""
        x = x / self.longest
        return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))])

    def rows(self, x: np.ndarray) -> np.ndarray:
        """Codes of indexed vectors, a byte for each substring."""
        return np.packbits((self._lifted(x) - self.mean) @ self.turn > 0, axis=1)

    def queries(self, q: np.ndarray) -> np.ndarray:
        """Codes of query vectors; their length doesn't matter."""
        q = q / np.linalg.norm(q, axis=1, keepdims=True)
        return np.packbits((np.column_stack([q, np.zeros(len(q))]) - self.mean) @ self.turn > 0, axis=1)

    def _radius(self, sample: np.ndarray, k: int, recall: float) -> int:
        """The least radius that holds the wanted share of the sample's true neighbours."""
        asked = sample[:500]
        scores = asked @ sample.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
        apart = np.bitwise_count(self.queries(asked)[:, None] ^ self.rows(sample)[near]).sum(2, dtype=int)
        return int(np.quantile(apart, recall, method="higher")) if apart.size else 64


class Index:
    """Substring indexes over one block of vectors, as bitmaps of rows for each value."""

    def __init__(self, codes: Codes, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.codes, self.learned = ids, vectors, codes.rows(vectors), codes
        self.reach: dict[int, list[np.ndarray]] = {}

    def _reach(self, near: int) -> list[np.ndarray]:
        """For each substring and value: bitmap of the rows at most ``near`` bits away in that substring."""
        if near not in self.reach:
            made = []
            for part in self.codes.T:
                exact = np.packbits(part == np.arange(256, dtype=np.uint8)[:, None], axis=1)
                made.append(np.stack([np.bitwise_or.reduce(exact[_DISTANCE[v] <= near], axis=0) for v in range(256)]))
            self.reach[near] = made
        return self.reach[near]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code is at most ``radius`` bits from ``code``: by pigeonhole, then exactly."""
        parts = self._reach(radius // len(code))
        found = np.bitwise_or.reduce([parts[i][v] for i, v in enumerate(code)], axis=0)
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.ids)))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=int) <= radius]

    def search(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows other than the query's own; the radius grows until there are ``k``."""
        radius, most = self.learned.radius, 8 * len(code)
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query_id]
            if len(rows) >= k or radius >= most:
                break
            radius = min(most, radius + len(code))
        scores = (self.vectors[rows] * query).sum(1)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, sample: int = 10_000,
            block: int = 8192) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: (``query_id``, ``rank``, ``vec_id``, ``score``).

    Both have ``vec_id`` and ``embedding``. Nearness is the inner product in
    double precision, ties go to the smaller id. The rotation is learned from
    at most ``sample`` rows; every row is indexed. Vectors and queries meet block by
    block. Rows with a null id, and vectors that are null, zero or hold null or
    non-finite numbers, take no part; of rows that share an id, one counts.
    """

    def sound(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.where(F.col("vec_id").isNotNull() & fine).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
            F.min(x).alias("embedding"))

    result = "query_id long, vec_id long, score double"
    rows, asked = checkpointed(sound(vectors)), checkpointed(sound(queries))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))
    n, longest = rows.agg(F.count("*"), F.max(length)).first()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    if not n:
        return vectors.sparkSession.createDataFrame([], result).select("query_id", rank.alias("rank"), "vec_id", "score")
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    codes = Codes(np.array([r.embedding for r in drawn]), longest, k, recall)
    across, down = -(-n // block), -(-asked.count() // block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, cell, waiting = None, None, []
        for batch in batches:
            cells, ids = batch.column("cell").to_pylist(), batch.column("vec_id").to_numpy()
            asks = batch.column("asks").to_pylist()
            x = batch.column("embedding").flatten().to_numpy().reshape(len(ids), -1)
            codes_here = codes.queries(x)
            found = []
            for i, own in enumerate(cells):
                if own != cell:
                    cell, index, waiting = own, None, []
                if not asks[i]:
                    waiting.append((ids[i], x[i]))
                elif waiting:
                    index = index or Index(codes, np.array([w[0] for w in waiting]), np.array([w[1] for w in waiting]))
                    near, scores = index.search(ids[i], x[i], codes_here[i], k)
                    found.append((np.full(len(near), ids[i]), near, scores))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["query_id", "vec_id", "score"])

    own = F.pmod(F.xxhash64("vec_id"), F.lit(across))
    other = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, down)))
    cells = rows.select(F.explode(F.sequence(F.lit(0), F.lit(max(1, down) - 1))).alias("j"), own.alias("i"), F.lit(False).alias("asks"), "*")
    cells = cells.unionByName(asked.select(
        other.alias("j"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("i"), F.lit(True).alias("asks"), "*"))
    cells = cells.select((F.col("i") * max(1, down) + F.col("j")).alias("cell"), "asks", "vec_id", "embedding")
    found = cells.repartition("cell").sortWithinPartitions("cell", "asks").mapInArrow(search, result)
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))

"""Tables that a stream updates batch by batch, with snapshots.

Each batch adds one folder of rows. Rows are combined by a merge that doesn't
depend on order or grouping, such as sums or the newest row of each key. So old
batches can be merged into a snapshot at any time: readers take the newest
finished snapshot and the batches after it. A replayed batch replaces its own
rows, and changes nothing once it is part of a snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH, SNAPSHOT = "batch_id", "through"


class BatchTable:
    """Rows of ``schema`` below ``path``, combined by ``merge``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one batch, in place of those of an earlier attempt."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def finished(self, kind: str) -> list[int]:
        """Numbers of the stored batches or snapshots whose write has ended."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}=*/_SUCCESS")
        files = found.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(found) or []
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files)

    def parts(self, before: int | None = None) -> DataFrame:
        """Stored rows with ``merged`` and ``batch_id``, the last batch they hold; only batches ``before`` the one given."""
        usable = [n for n in self.finished(SNAPSHOT) if before is None or n < before]
        last = usable[-1] if usable else -1
        names = [(f"{SNAPSHOT}={last}", True, last)] if usable else []
        batches = [n for n in self.finished(BATCH) if n > last and (before is None or n < before)]
        none = self.spark.range(0).select(F.from_json(F.lit("{}"), self.schema).alias("row"))  # unlike an empty list, it starts no Python workers
        found = none.select("row.*", F.lit(False).alias("merged"), F.lit(0).cast("long").alias(BATCH))
        for name, merged, number in names:
            rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}")
            found = found.unionByName(rows.select("*", F.lit(merged).alias("merged"), F.lit(number).cast("long").alias(BATCH)))
        if batches:
            rows = self.spark.read.schema(f"{self.schema}, {BATCH} long").option("basePath", self.path).parquet(
                *(f"{self.path}/{BATCH}={n}" for n in batches))
            found = found.unionByName(rows.withColumn("merged", F.lit(False)))
        return found

    def read(self, before: int | None = None) -> DataFrame:
        """The table's merged rows, after all batches or as it was ``before`` a given one."""
        return self.merge(self.parts(before).drop("merged", BATCH))

    def compact(self, through: int) -> None:
        """Merge all batches up to ``through`` into a snapshot, unless there is one.

        Readers see it once it is complete. The merged batches stay on disk;
        :meth:`superseded` lists what may be deleted when no reader uses it.
        """
        if through >= 0 and through not in self.finished(SNAPSHOT):
            self.read(before=through + 1).write.mode("overwrite").parquet(f"{self.path}/{SNAPSHOT}={through}")

    def superseded(self) -> list[str]:
        """Folders that new readers no longer need."""
        snapshots = self.finished(SNAPSHOT)
        last = snapshots[-1] if snapshots else -1
        return [f"{self.path}/{SNAPSHOT}={n}" for n in snapshots[:-1]] + [
            f"{self.path}/{BATCH}={n}" for n in self.finished(BATCH) if n <= last]

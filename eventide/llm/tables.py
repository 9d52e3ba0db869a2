"""Shared plumbing: reading tables, reliable checkpoints, per-document Python steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.llm.bytetext import slices
from eventide.plans import table
from eventide.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table: ids and whole texts."""
    return table(spark, base, "documents").select("doc_id", "text")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder that all executors share.

    The folder is removed when the Spark application ends.
    """
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def checkpointed(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and continue from there.

    A lost executor then costs no more than the steps since this point. Whole texts
    take much less room with ``zstd`` as their ``compression``.
    """
    path = shared_path(df.sparkSession, "step")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(df: DataFrame, schema: str, rows: Callable[[list[str]], Iterable[tuple]], *keep: str) -> DataFrame:
    """Apply ``rows`` to lists of whole texts; it returns one tuple for each text.

    The result has the columns ``keep`` followed by those of ``schema``. A null
    text counts as an empty one. Work goes by slices of a few megabytes, so
    memory doesn't grow with a partition.
    """
    kept = df.select(*keep, F.coalesce("text", F.lit("")).alias("__text"))
    out = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]] + [schema])

    def run(batches):
        for part in slices(batches, "__text"):
            made = zip(*rows(part.column("__text").to_pylist()), strict=True)
            columns = [pa.array(c, f.type) for c, f in zip(made, fields[len(keep):], strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [f.name for f in fields])

    fields = list(to_arrow_schema(df.sparkSession.createDataFrame([], out).schema))
    return kept.mapInArrow(run, out)

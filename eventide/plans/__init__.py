"""Jobs over a folder of landed tables.

Each job function takes a ``SparkSession`` and the folder holding the input
tables (``<base>/<table>.parquet``) and returns the result DataFrame. Reference
SQL beside a job states the same result for an independent engine; the tests
compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.session import use_utc


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the landing folder ``base`` (UTC session)."""
    use_utc(spark)
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def sql_text(name: str) -> str:
    """Reference SQL stored beside the jobs as ``<name>.sql``."""
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

"""From raw documents to training tokens, as a chain of restartable stages.

Each stage gets the session, the documents its predecessor kept and the folder
of landed tables. Its result is written as Parquet and read again, so a failure
costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import mixing, quality, secrets, similar, tokens
from eventide.llm.tables import shared_path
from eventide.plans import table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.keep_one_of_each(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixing.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its id, source and number of tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokens.encode(docs, path, "doc_id", "source").select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secret scan", documents_without_secrets),
    ("source mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; intermediate results go to the shared checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to a tokenised training mix.

Documents of low quality go, one document of each group of near copies stays, personal data gets
pseudonyms, sources are mixed to their weights, and the mix is encoded. Every stage reads what the
one before it wrote, so a run that breaks off can go on from the last finished stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, mixing, ngram_join, pseudonyms, quality
from kestrel.operators.joins import broadcast_if_small
from kestrel.session import job_folder
from kestrel.sources.tables import read_table

PSEUDONYM_KEY = "KESTREL_PSEUDONYM_KEY"  # environment variable with the secret key of the pseudonyms
SOURCE_WEIGHTS, BUDGET, REPEATS = [3, 1, 2], 1.5, 2
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000  # whole texts are long, so fewer of them than usual go to a Python worker at once


def _small_batches(spark: SparkSession) -> None:
    """Bounds the memory of Python workers; the setting stays, as Spark reads it when a stage is written."""
    spark.conf.set(BATCH, str(min(BATCH_ROWS, int(spark.conf.get(BATCH, "10000")))))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than not; labels come from the ``labels`` table."""
    _small_batches(spark)
    scored = quality.score_quality(docs, read_table(spark, data_dir, "labels"), ["source", "lang"])
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar five-word shingles, the one with the smallest id."""
    _small_batches(spark)
    copies = ngram_join.similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(broadcast_if_small(copies.checkpoint()), "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data replaced by pseudonyms, linked across documents."""
    _small_batches(spark)
    key = pseudonyms.secret_key(os.environ.get(PSEUDONYM_KEY))
    replaced = pseudonyms.pseudonymise_texts(docs, key)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the order of the mix, repeated where a source's share exceeds its size."""
    return mixing.fair_mix(docs, SOURCE_WEIGHTS, BUDGET, REPEATS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts; the vocabulary lies in the folder TOKENIZER_DIR."""
    _small_batches(spark)
    return bpe.encode_texts(docs, bpe.rank_file(spark, bpe.default_rank_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", hide_personal_data),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one wrote."""
    folder, docs = job_folder(spark, "corpus", fresh=True), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

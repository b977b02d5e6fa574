"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result
to the shared checkpoint folder and reads it again, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.llm import decontamination, language_id, packing, secret_scan, simhash, tokens
from ctrlane.session import ensure_checkpoint_dir
from ctrlane.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language: null, empty or without letters."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return found.where(found.lang_pred != language_id.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.where("size(benchmark_items) = 0").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out secrets; every document stays."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2,048."""
    return packing.pack_documents(docs, tokens.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4()}")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(i))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

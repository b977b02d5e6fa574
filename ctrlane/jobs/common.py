"""Inputs shared by the jobs: deduplicated training rows, test rows, outputs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ctrlane.operators.impressions import LABEL, distinct_rows, label_col
from ctrlane.sources.tables import read_table


def labelled_rows(impressions: DataFrame) -> DataFrame:
    """One row per ID, label as tinyint with null as 0."""
    return distinct_rows(impressions).withColumn(LABEL, label_col())


def train_rows(spark: SparkSession, data_dir: str, label: bool = True) -> DataFrame:
    """Training impressions, one row per ID, label as tinyint with null as 0."""
    rows = read_table(spark, data_dir, "train_impressions")
    return labelled_rows(rows) if label else distinct_rows(rows)


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_impressions")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's side tables: ``spark.ctrlane.output.dir`` or the checkpoint root."""
    base = spark.conf.get("spark.ctrlane.output.dir", None)
    if not base:
        from ctrlane.session import ensure_checkpoint_dir
        base = os.path.join(os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/")), "ctrlane_out")
    return os.path.join(base, name)


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Side-output folder of a job, keyed by its input folder."""
    tag = hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return os.path.join(output_dir(spark, name), tag)

"""Folds, splits and samples of the training impressions, keyed on ID hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.jobs.common import train_rows
from ctrlane.operators import sampling as smp
from ctrlane.operators.impressions import ID, LABEL, TIME
from ctrlane.operators.ordering import global_index


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rows(spark, data_dir).select(ID, LABEL)


def index_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five round-robin folds by ID position: ``(i·104729 + 42) mod 5``."""
    return smp.index_folds(_keyed(spark, data_dir).select(ID)).select(ID, "fold")


def hash_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds from the first 8 hex digits of MD5(ID)."""
    return smp.hash_folds(_keyed(spark, data_dir).select(ID)).select(ID, "fold")


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/validation split by a salted hash of the ID."""
    return smp.hash_split(_keyed(spark, data_dir).select(ID)).select(ID, "is_train")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds with each class's count per fold equal to within one row."""
    return smp.stratified_folds(_keyed(spark, data_dir)).select(ID, LABEL, "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stratified fifth of the training rows held out for validation."""
    return smp.holdout(_keyed(spark, data_dir)).select(ID, LABEL, "is_valid")


def time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding-window time folds with train and valid roles."""
    return smp.time_folds(train_rows(spark, data_dir).select(ID, TIME), k=3)


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks plus exactly two non-clicks per click in hash order."""
    return smp.downsample_negatives(_keyed(spark, data_dir)).select(ID, LABEL)


def downsample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks plus each non-click kept with probability 2·pos/neg by hash."""
    return smp.downsample_bernoulli(_keyed(spark, data_dir)).select(ID, LABEL)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one class-balanced sample of at most 400,000 rows."""
    return smp.balanced_sample(_keyed(spark, data_dir)).select(ID, LABEL)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """200,000 distinct IDs in salted hash order."""
    return smp.sample_rows(_keyed(spark, data_dir).select(ID), 200_000).select(ID)


def tuning_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint non-click pools for tuning and the final fit, each down-sampled."""
    return smp.tuning_pools(_keyed(spark, data_dir)).select("pool", ID, LABEL)


def global_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive row numbers by event time (nulls last) then ID."""
    rows = train_rows(spark, data_dir, label=False).select(ID, TIME)
    return global_index(rows, [F.col(TIME).asc_nulls_last(), F.col(ID).asc()], name="row_index")

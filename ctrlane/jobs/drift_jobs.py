"""Drift reports: how the test week's histories and categories differ from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.functions.numeric import nan_to_null
from ctrlane.functions.sequences import parse_tokens
from ctrlane.jobs.common import test_rows, train_rows
from ctrlane.operators.impressions import CATEGORY_COLUMNS, SEQ, float_columns
from ctrlane.operators.ordering import running_totals

CODE_COLUMN = "l_feat_14"


def compare_counts(train: DataFrame, test: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key in both tables, 0 where a key is missing; null is a key of its own."""
    sides = train.select(*keys, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        test.select(*keys, F.lit(0).alias("a"), F.lit(1).alias("b")))
    return sides.groupBy(*keys).agg(F.sum("a").cast("bigint").alias("train_rows"), F.sum("b").cast("bigint").alias("test_rows"))


def history_token_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every history token in train and test, and the total variation distance.

    Shares are null, and so is the distance, where a table has no tokens.
    """
    train, test = (df.select(F.explode(parse_tokens(SEQ)).alias("token"))
                   for df in (train_rows(spark, data_dir, label=False), test_rows(spark, data_dir)))
    counts = compare_counts(train, test, ["token"]).persist()
    n = counts.agg(F.sum("train_rows").alias("n"), F.sum("test_rows").alias("m")).first()
    p, q = (F.col(c) / F.nullif(F.lit(total or 0), F.lit(0)) for c, total in (("train_rows", n["n"]), ("test_rows", n["m"])))
    shares = counts.select("token", F.col("train_rows").alias("train_count"), F.col("test_rows").alias("test_count"),
                           p.alias("train_share"), q.alias("test_share"))
    apart = shares.agg((F.sum(F.abs(F.col("train_share") - F.col("test_share"))) / 2).alias("total_variation"))
    return shares.crossJoin(F.broadcast(apart))


def _levels(df: DataFrame) -> DataFrame:
    """One row per category value: ``column`` and ``level``; numbers by value, NaN as null."""
    code: Column = F.col(CODE_COLUMN).cast("float")
    text = F.when(~F.isnan(code), F.when(code == 0, F.lit(0.0).cast("float")).otherwise(code)).cast("string")
    return df.select(*CATEGORY_COLUMNS, text.alias(CODE_COLUMN)).unpivot([], [*CATEGORY_COLUMNS, CODE_COLUMN], "column", "level")


def category_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of every category level in train and test, with the column's population stability index.

    The index smooths each count by half a row, so new and vanished levels stay finite.
    """
    levels = compare_counts(_levels(train_rows(spark, data_dir, label=False)), _levels(test_rows(spark, data_dir)), ["column", "level"])
    totals = levels.groupBy("column").agg(F.sum("train_rows").alias("n"), F.sum("test_rows").alias("m"), F.count(F.lit(1)).alias("l"))
    joined = levels.join(F.broadcast(totals), "column")
    p = (F.col("train_rows") + 0.5) / (F.col("n") + 0.5 * F.col("l"))
    q = (F.col("test_rows") + 0.5) / (F.col("m") + 0.5 * F.col("l"))
    index = joined.groupBy("column").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))
    status = F.when(F.col("train_rows") == 0, "new").when(F.col("test_rows") == 0, "vanished").otherwise("both")
    return joined.join(F.broadcast(index), "column").select(
        "column", "level", "train_rows", "test_rows", (F.col("train_rows") / F.nullif(F.col("n"), F.lit(0))).alias("train_share"),
        (F.col("test_rows") / F.nullif(F.col("m"), F.lit(0))).alias("test_share"), status.alias("status"), "psi")


def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per float column the missing shares in train and test and their Kolmogorov-Smirnov distance.

    The distance compares all present values, infinities included; it is null where a table has none.
    """
    train, test = train_rows(spark, data_dir, label=False), test_rows(spark, data_dir)
    cols = float_columns(train)
    train, test = (df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols]) for df in (train, test))
    n, m = (df.agg(F.count(F.lit(1)).alias("all"), *[F.count(c).alias(c) for c in cols]).first() for df in (train, test))
    sizes = spark.createDataFrame(
        [(c, *[(side["all"] - side[c]) / side["all"] if side["all"] else None for side in (n, m)], n[c], m[c]) for c in cols],
        "column string, train_missing double, test_missing double, n bigint, m bigint")
    counts = compare_counts(*[df.unpivot([], cols, "column", "value").where("value is not null") for df in (train, test)], ["column", "value"])
    below = running_totals(counts, ["column"], ["value"], ["train_rows", "test_rows"]).join(F.broadcast(sizes), "column")
    gap = F.abs(F.col("cum_train_rows") / F.nullif("n", F.lit(0)) - F.col("cum_test_rows") / F.nullif("m", F.lit(0)))
    return sizes.join(below.groupBy("column").agg(F.max(gap).alias("ks")), "column", "left").select(
        "column", "train_missing", "test_missing", "ks")

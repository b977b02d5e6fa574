"""Category encoding jobs over training and test impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.functions.hashing import hash32
from ctrlane.jobs.common import job_dir, test_rows, train_rows
from ctrlane.operators import encoding as enc
from ctrlane.operators.impressions import CATEGORY_COLUMNS, CATEGORY_COLUMNS_WITH_CODE, ID, LABEL
from ctrlane.operators.ordering import running_totals
from ctrlane.operators.sampling import index_folds
from ctrlane.sources.tables import write_table

TE_M = 50.0
TE_RARE = 20


def fit_oof_encoder(spark: SparkSession, data_dir: str) -> tuple[DataFrame, enc.TargetEncoding]:
    train = index_folds(train_rows(spark, data_dir).select(ID, LABEL, *CATEGORY_COLUMNS))
    train = train.cache()
    encoder = enc.TargetEncoding(CATEGORY_COLUMNS, m=TE_M, rare=TE_RARE).fit(train)
    return train, encoder


def oof_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold smoothed click rate of the five category columns.

    Folds are round-robin by ID position; the fitted state (prior and pooled
    level totals) is saved for encoding new rows.
    """
    train, encoder = fit_oof_encoder(spark, data_dir)
    state_dir = job_dir(spark, "target_encoding_state", data_dir)
    write_table(encoder.state(), f"{state_dir}/levels")
    write_table(encoder.rare_levels(), f"{state_dir}/rare_levels")
    out = encoder.transform_oof(train)
    return out.select(ID, "fold", *[c + "_te" for c in CATEGORY_COLUMNS])


def oof_encoding_reliability(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Observed click rate against the out-of-fold encoding, in bins of the encoding per column.

    Bins hold about equally many rows; equal encodings share one, so some may be missing.
    """
    train, encoder = fit_oof_encoder(spark, data_dir)
    coded = encoder.transform_oof(train).select(LABEL, *[F.round(c + "_te", 9).alias(c) for c in CATEGORY_COLUMNS])
    counts = coded.unpivot([LABEL], CATEGORY_COLUMNS, "column", "te").groupBy("column", "te").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(LABEL).alias("clicks"))
    smaller = F.col("cum_rows") - F.col("rows")
    binned = running_totals(counts, ["column"], ["te"], ["rows"]).withColumn(
        "bin", (F.floor(bins * smaller / max(1, train.count())) + 1).cast("int"))
    total = binned.groupBy("column", "bin").agg(
        F.sum("rows").alias("rows"), F.sum("clicks").alias("clicks"), F.min("te").alias("te_min"), F.max("te").alias("te_max"),
        (F.sum(F.col("te") * F.col("rows")) / F.sum("rows")).alias("te_mean"))
    return total.withColumn("click_rate", F.col("clicks") / F.col("rows"))


def target_encoding_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted target-encoding state: pooled level totals and a prior row, saved as a table."""
    state_dir = job_dir(spark, "target_encoding_state", data_dir)
    save_encoder_state(spark, data_dir, state_dir)
    return spark.read.parquet(f"{state_dir}/levels")


def save_encoder_state(spark: SparkSession, data_dir: str, state_dir: str) -> None:
    """Fit target encodings on all training rows and save what encoding new rows needs."""
    train = train_rows(spark, data_dir).select(ID, LABEL, *CATEGORY_COLUMNS).withColumn("fold", F.lit(0))
    encoder = enc.TargetEncoding(CATEGORY_COLUMNS, m=TE_M, rare=TE_RARE).fit(train)
    write_table(encoder.state(), f"{state_dir}/levels")
    write_table(encoder.rare_levels(), f"{state_dir}/rare_levels")


def target_encode_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows encoded from saved full-training level totals; unseen levels at the prior."""
    state_dir = job_dir(spark, "target_encode_test", data_dir)
    save_encoder_state(spark, data_dir, state_dir)
    levels, rare = (spark.read.parquet(f"{state_dir}/{name}") for name in ("levels", "rare_levels"))
    test = test_rows(spark, data_dir).select(ID, *CATEGORY_COLUMNS)
    return enc.apply_level_state(test, levels, rare, CATEGORY_COLUMNS, TE_M).select(ID, *[c + "_te" for c in CATEGORY_COLUMNS])


def kfold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold (MD5 hash folds) target encoding of six columns, m = 20, no pooling."""
    cols = CATEGORY_COLUMNS_WITH_CODE
    train = train_rows(spark, data_dir).select(ID, LABEL, *cols)
    train = train.withColumn("fold", F.pmod(hash32(ID), F.lit(5)).cast("int")).cache()
    encoder = enc.TargetEncoding(cols, m=20.0, rare=0, numeric_cols=["l_feat_14"]).fit(train)
    tr = encoder.transform_oof(train).select(F.lit("train").alias("source"), ID, "fold",
                                             *[c + "_te" for c in cols])
    te = encoder.transform(test_rows(spark, data_dir).select(ID, *cols)).select(
        F.lit("test").alias("source"), ID, F.lit(None).cast("int").alias("fold"),
        *[c + "_te" for c in cols])
    return tr.unionByName(te)


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training count of each row's level for six columns, train and test rows."""
    cols = CATEGORY_COLUMNS_WITH_CODE
    train = train_rows(spark, data_dir).select(ID, *cols).cache()
    test = test_rows(spark, data_dir).select(ID, *cols)
    both = train.withColumn("source", F.lit("train")).unionByName(test.withColumn("source", F.lit("test")))
    out = enc.frequency_encode(train, both, cols, numeric_cols=["l_feat_14"])
    return out.select("source", ID, *[c + "_freq" for c in cols])


def _train_and_test(spark: SparkSession, data_dir: str, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    train = train_rows(spark, data_dir).select(ID, *cols).withColumn("source", F.lit("train")).cache()
    test = test_rows(spark, data_dir).select(ID, *cols).withColumn("source", F.lit("test"))
    return train, test


def bucket_rare_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null → __NA__, training levels under 50 rows → __RARE__, for train and test rows."""
    train, test = _train_and_test(spark, data_dir, CATEGORY_COLUMNS)
    out = enc.bucket_rare(train, train.unionByName(test), CATEGORY_COLUMNS, min_count=50)
    return out.select("source", ID, *CATEGORY_COLUMNS)


def ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes by sorted training level order after rare pooling; unseen -1."""
    train, test = _train_and_test(spark, data_dir, CATEGORY_COLUMNS)
    mapped = enc.bucket_rare(train, train.unionByName(test), CATEGORY_COLUMNS, min_count=50).cache()
    codes = enc.ordinal_codes(mapped.where(F.col("source") == "train"), CATEGORY_COLUMNS)
    return enc.apply_codes(mapped, codes, CATEGORY_COLUMNS).select("source", ID, *CATEGORY_COLUMNS)


def hash_bucket_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels hashed into one million buckets (MD5-based, stable)."""
    train = train_rows(spark, data_dir, label=False)
    return train.select(ID, *enc.hash_encode(CATEGORY_COLUMNS, 1_000_000))

"""Jobs over the browsing history ``seq`` of training impressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.functions import sequences as sq
from ctrlane.jobs.common import job_dir, train_rows
from ctrlane.operators import history
from ctrlane.operators.impressions import ID, SEQ, distinct_rows
from ctrlane.sources.tables import read_table, write_table


def parsed_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One integer token list per distinct training ID."""
    return train_rows(spark, data_dir, label=False).select(ID, sq.parse_tokens(SEQ).alias("tokens"))


def history_features(spark: SparkSession, data_dir: str, features: Column) -> DataFrame:
    """``ID`` and some ``features`` of each history, one row per distinct training ID.

    Copies of a row have the same features, so these are shuffled instead of the histories.
    """
    return distinct_rows(read_table(spark, data_dir, "train_impressions").select(ID, features.alias("features")))


def parse_seq_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """History text parsed to integer tokens, malformed pieces skipped."""
    return parsed_histories(spark, data_dir)


def token_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, distinct tokens, top tokens, last token, longest run, entropy, decayed distinct."""
    return history_features(spark, data_dir, sq.token_features(sq.parse_tokens(SEQ))).select(ID, "features.*")


def top_token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 tokens with the most occurrences over all training histories."""
    return history.top_tokens(parsed_histories(spark, data_dir), 50)


def vocab_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each of the 50 vocabulary tokens among each history's tokens."""
    parsed = parsed_histories(spark, data_dir).cache()
    vocab = [r["token"] for r in history.top_tokens(parsed, 50).orderBy("rank").collect()]
    return parsed.select(ID, sq.vocab_ratios(vocab)("tokens").alias("ratios"))


def hashed_bag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each history's tokens in each of 128 BLAKE2b buckets."""
    return history_features(spark, data_dir, sq.hashed_bag(128)(sq.parse_tokens(SEQ))).withColumnRenamed("features", "h")


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history read as a numeric series: level, spread, differences, slope, recent windows."""
    return history_features(spark, data_dir, sq.series_stats(sq.parse_series(SEQ))).select(ID, "features.*")


def asinh_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 256 values through asinh, clipped to ±30: length, mean and std."""
    return history_features(spark, data_dir, sq.asinh_stats(sq.parse_series(SEQ, empty_as_zero=False))).select(ID, "features.*")


def padded_token_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width last-1400 token lists with out-of-vocabulary and padding codes."""
    parsed = parsed_histories(spark, data_dir)
    return parsed.select(ID, *sq.pad_tokens(F.col("tokens")))


def sequence_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-history length, sum, moments, range, monotonic flags and unique/duplicate ratios."""
    return history_features(spark, data_dir, sq.profile(sq.parse_tokens(SEQ))).select(ID, "features.*")


def sequence_emptiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of null, blank and parsed-to-nothing histories."""
    return history.sequence_emptiness(train_rows(spark, data_dir, label=False))


def token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 tokens with counts and their share of the top-100 total."""
    top = history.top_tokens(parsed_histories(spark, data_dir), 100)
    total = top.agg(F.sum("occurrences").alias("_t"))
    return top.crossJoin(total).select("rank", "token", F.col("occurrences").alias("count"),
                                       (F.col("occurrences") / F.col("_t")).alias("freq"))


def sequence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, non-empty rows, empty share and length statistics of the histories."""
    return history.sequence_summary(parsed_histories(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories counted by token length."""
    return history.length_histogram(parsed_histories(spark, data_dir))


def token_digit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last decimal digit of all token occurrences, all ten digits listed."""
    return history.token_digit_distribution(parsed_histories(spark, data_dir))


def position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position 1..20: reach, mean, spread, mode and distinct tokens."""
    return history.position_stats(parsed_histories(spark, data_dir))


def sequence_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the histories once and write every profile as its own table.

    The parsed lists are persisted and shared by the summary, length
    histogram, token frequency, digit distribution and position tables.
    """
    parsed = parsed_histories(spark, data_dir).persist()
    out = job_dir(spark, "sequence_profile", data_dir)
    top = history.top_tokens(parsed, 100)
    total = top.agg(F.sum("occurrences").alias("_t"))
    freq = top.crossJoin(total).select("rank", "token", F.col("occurrences").alias("count"),
                                       (F.col("occurrences") / F.col("_t")).alias("freq"))
    write_table(history.length_histogram(parsed), f"{out}/length_histogram")
    write_table(freq, f"{out}/token_frequency")
    write_table(history.token_digit_distribution(parsed), f"{out}/digit_distribution")
    write_table(history.position_stats(parsed), f"{out}/position_stats")
    write_table(history.sequence_summary(parsed), f"{out}/summary")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/summary")

"""Reproducible folds, splits and samples keyed on a salted hash of the ID.

Nothing here draws random numbers: membership is a pure function of the key
(and of counts computed by aggregates), so reruns, retried tasks and other
partitionings give the same rows.  "Hash order" with salt ``s`` sorts by
``(hash32(ID, s), ID)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlane.functions.hashing import TWO_POW_32, hash32, unit_hash
from ctrlane.operators.impressions import ID, LABEL
from ctrlane.operators.ordering import global_index, running_totals


def index_folds(df: DataFrame, k: int = 5, seed: int = 42, key: str = ID,
                multiplier: int = 104729) -> DataFrame:
    """Round-robin folds by position: ``(i·104729 + seed) mod k``.

    ``i`` is the 0-based position of the key in ascending key order, computed
    with a distributed row index (no single-task window).
    """
    indexed = global_index(df, [key], name="_i")
    fold = F.pmod(F.col("_i") * F.lit(multiplier) + F.lit(seed), F.lit(k)).cast("int")
    return indexed.withColumn("fold", fold).drop("_i")


def hash_folds(df: DataFrame, k: int = 5, key: str = ID, salt: str = "") -> DataFrame:
    """``fold = hash32(key, salt) mod k``; a null key goes to fold 1."""
    fold = F.coalesce(F.pmod(hash32(key, salt), F.lit(k)), F.lit(1)).cast("int")
    return df.withColumn("fold", fold)


def hash_split(df: DataFrame, train_share: float = 0.8, key: str = ID,
               salt: str = "split:") -> DataFrame:
    """``is_train`` when ``hash32(key, salt) mod 1000 < 1000·train_share``."""
    threshold = int(round(train_share * 1000))
    return df.withColumn("is_train", F.pmod(hash32(key, salt), F.lit(1000)) < F.lit(threshold))


def rank_within(df: DataFrame, by: list[str], key: str = ID, salt: str = "",
                name: str = "_r") -> DataFrame:
    """0-based rank of each row in hash order within groups ``by``.

    Groups here are classes (two of them), so a plain window would put half
    the table in one task.  Instead each row counts its group's rows with a
    smaller ``(hash, key)``: running totals over range partitions.
    """
    keyed = df.select("*", hash32(key, salt).alias("_h"))
    ones = keyed.withColumn("_one", F.lit(1))
    ranked = running_totals(ones, by, ["_h", key], ["_one"], prefix="_cum")
    return ranked.withColumn(name, (F.col("_cum_one") - 1).cast("bigint")).drop("_h", "_one", "_cum_one")


def stratified_folds(df: DataFrame, k: int = 5, label: str = LABEL, key: str = ID,
                     salt: str = "strat:") -> DataFrame:
    """Within each class, number rows in hash order and take ``r mod k``."""
    ranked = rank_within(df, [label], key, salt)
    return ranked.withColumn("fold", F.pmod(F.col("_r"), F.lit(k)).cast("int")).drop("_r")


def holdout(df: DataFrame, frac: float = 0.2, label: str = LABEL, key: str = ID,
            salt: str = "holdout:") -> DataFrame:
    """``is_valid`` for the first ``ceil(frac·n)`` rows of each class in hash order."""
    ranked = rank_within(df, [label], key, salt)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(F.broadcast(sizes), on=label)
    return out.withColumn("is_valid", F.col("_r") < F.ceil(F.lit(frac) * F.col("_n"))).drop("_r", "_n")


def class_counts(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(positives, negatives): two numbers to the driver."""
    row = df.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
                 F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg")).first()
    return int(row["pos"] or 0), int(row["neg"] or 0)


def first_in_hash_order(df: DataFrame, n: int, key: str = ID, salt: str = "") -> DataFrame:
    """The first ``n`` rows in hash order with salt ``salt`` (all when fewer).

    Hashes are uniform over 32 bits, so rows with a hash below a cut just
    above ``n/N·2**32`` (four standard deviations of margin, widened if it
    falls short) hold the first ``n`` rows.  Only that small superset is
    ranked, with a distributed row index; the result is exact.
    """
    if n <= 0:
        return df.limit(0)
    keyed = df.select("*", hash32(key, salt).alias("_h"))
    total = keyed.count()
    if n >= total:
        return df
    cut = min(TWO_POW_32, (n + 4 * math.sqrt(n) + 100) / total * TWO_POW_32)
    while True:
        candidates = keyed.where(F.col("_h") < F.lit(cut))
        if cut >= TWO_POW_32 or candidates.count() >= n:
            break
        cut = min(TWO_POW_32, cut * 2)
    ranked = global_index(candidates, ["_h", key], name="_r")
    return ranked.where(F.col("_r") < F.lit(n)).drop("_h", "_r")


def downsample_negatives(df: DataFrame, ratio: float = 2.0, label: str = LABEL, key: str = ID,
                         salt: str = "neg:") -> DataFrame:
    """All positives plus the first ``min(neg, ratio·pos)`` negatives in hash order."""
    pos, _ = class_counts(df, label)
    keep = int(ratio * pos)
    negatives = first_in_hash_order(df.where(F.col(label) != 1), keep, key, salt)
    return df.where(F.col(label) == 1).unionByName(negatives)


def downsample_bernoulli(df: DataFrame, ratio: float = 2.0, label: str = LABEL, key: str = ID,
                         salt: str = "bern:") -> DataFrame:
    """Keep each negative when ``unit_hash(key, salt) < min(1, ratio·pos/neg)``."""
    pos, neg = class_counts(df, label)
    q = 1.0 if neg == 0 else min(1.0, ratio * pos / neg)
    return df.where((F.col(label) == 1) | (unit_hash(key, salt) < F.lit(q)))


def balanced_sample(df: DataFrame, max_rows: int = 400_000, label: str = LABEL, key: str = ID,
                    neg_salt: str = "neg:", cap_salt: str = "cap:") -> DataFrame:
    """One negative per positive in hash order, then a cap in another hash order."""
    pos, neg = class_counts(df, label)
    negatives = first_in_hash_order(df.where(F.col(label) != 1), min(neg, pos), key, neg_salt)
    sample = df.where(F.col(label) == 1).unionByName(negatives)
    if pos + min(neg, pos) > max_rows:
        sample = first_in_hash_order(sample, max_rows, key, cap_salt)
    return sample


def sample_rows(df: DataFrame, n: int = 200_000, key: str = ID, salt: str = "sample:") -> DataFrame:
    """The first ``n`` keys in hash order: a sample without replacement."""
    return first_in_hash_order(df, n, key, salt)


def tuning_pools(df: DataFrame, mod: int = 10, rem: int = 0, ratio: float = 2.0,
                 label: str = LABEL, key: str = ID, pool_salt: str = "pool:",
                 neg_salt: str = "neg:") -> DataFrame:
    """Disjoint negative pools 'tune' and 'final', each down-sampled; positives in both."""
    in_tune = F.pmod(hash32(key, pool_salt), F.lit(mod)) == F.lit(rem)
    negatives = df.where(F.col(label) != 1).withColumn(
        "pool", F.when(in_tune, F.lit("tune")).otherwise(F.lit("final")))
    pos, _ = class_counts(df, label)
    keep = int(ratio * pos)
    ranked = rank_within(negatives, ["pool"], key, neg_salt)
    kept_neg = ranked.where(F.col("_r") < F.lit(keep)).drop("_r")
    positives = df.where(F.col(label) == 1)
    both = positives.withColumn("pool", F.lit("tune")).unionByName(
        positives.withColumn("pool", F.lit("final")))
    return both.unionByName(kept_neg)


def time_folds(df: DataFrame, k: int = 3, time_col: str = "event_time", key: str = ID) -> DataFrame:
    """Expanding-window folds: fold j validates block j and trains on all earlier rows.

    Output rows ``(fold, key, role)``; positions come from a distributed
    row index over ``(time asc nulls last, key)``.
    """
    indexed = global_index(df.select(key, time_col),
                           [F.col(time_col).asc_nulls_last(), F.col(key).asc()], name="_p")
    n = df.count()
    b = n // (k + 1)
    spark = df.sparkSession
    folds = spark.createDataFrame(
        [(j, n - (k - j + 1) * b, n - (k - j) * b - 1) for j in range(1, k + 1)],
        "fold int, v_start long, v_end long")
    joined = indexed.join(F.broadcast(folds), F.col("_p") <= F.col("v_end"))
    role = F.when(F.col("_p") >= F.col("v_start"), F.lit("valid")).otherwise(F.lit("train"))
    return joined.select("fold", key, role.alias("role"))

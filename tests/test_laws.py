"""Laws the jobs promise, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from ctrlane.jobs import sampling_jobs, sequence_jobs
from ctrlane.jobs.common import train_rows


def test_history_share_laws(spark, sf01):
    bag = sequence_jobs.hashed_bag_features(spark, sf01).select(F.aggregate("h", F.lit(0.0), lambda a, b: a + b).alias("s"))
    sums = [r["s"] for r in bag.collect()]
    assert all(s == pytest.approx(1.0) or s == 0.0 for s in sums)
    ratios = sequence_jobs.vocab_ratio_features(spark, sf01).select(
        F.aggregate("ratios", F.lit(0.0), lambda a, b: a + b).alias("s")).collect()
    assert all(r["s"] <= 1.0 + 1e-12 for r in ratios)
    hist = sequence_jobs.length_histogram(spark, sf01).agg(F.sum("count")).first()[0]
    assert hist == train_rows(spark, sf01, label=False).count()
    freq = sequence_jobs.token_frequency(spark, sf01).agg(F.sum("freq")).first()[0]
    assert freq == pytest.approx(1.0)


def test_tuning_pools_disjoint_negatives(spark, sf01):
    pools = sampling_jobs.tuning_pools(spark, sf01).where(F.col("clicked") == 0)
    assert pools.groupBy("ID").count().where("count > 1").count() == 0

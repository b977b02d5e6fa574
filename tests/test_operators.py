"""Operators against brute-force versions and their laws."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrlane.functions.hashing import hash32
from ctrlane.functions.numeric import inverse_normal_cdf, inverse_normal_cdf_np
from ctrlane.operators import sampling as smp
from ctrlane.operators.ordering import exact_quantiles, global_index, running_totals


def test_hash_of_42(spark):
    r = spark.createDataFrame([("42",)], "ID string").select(hash32("ID").alias("h")).first()
    assert r["h"] == 2714814184 and r["h"] % 5 == 4


def test_global_index_independent_of_partitioning(spark):
    rng = random.Random(3)
    keys = [f"k{rng.randint(0, 10**6):07d}_{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "ID string")
    expected = {k: i for i, k in enumerate(sorted(keys))}
    for parts in (1, 3, 7):
        got = {r["ID"]: r["row_index"] for r in global_index(df.repartition(parts), ["ID"]).collect()}
        assert got == expected


def test_running_totals_brute_force(spark):
    rng = random.Random(5)
    rows = [(g, i, rng.randint(0, 9)) for g in ("a", "b", None) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, o int, v int").repartition(4)
    got = {(r["g"], r["o"]): r["cum_v"] for r in running_totals(df, ["g"], ["o"], ["v"]).collect()}
    for g in ("a", "b", None):
        acc = 0
        for (gg, o, v) in sorted((x for x in rows if x[0] == g), key=lambda x: x[1]):
            acc += v
            assert got[(g, o)] == acc


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = {"a": rng.normal(size=301).round(2), "b": np.array([1.0, 2.0, 3.0, 10.0]), "c": np.array([4.0])}
    df = spark.createDataFrame([(k, float(v)) for k, arr in vals.items() for v in arr], "k string, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 1.0]
    got = {(r["k"], r["q_index"]): r["v"] for r in exact_quantiles(df, "k", "v", probs).collect()}
    for k, arr in vals.items():
        for i, q in enumerate(probs):
            assert got[(k, i)] == pytest.approx(np.percentile(arr, q * 100))


def test_inverse_normal_matches_stdlib(spark):
    ps = [1e-7, 1e-4, 0.02, 0.3, 0.5, 0.77, 0.975, 1 - 1e-7]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(inverse_normal_cdf(F.col("p"))).collect()]
    nd = statistics.NormalDist()
    for p, g, h in zip(ps, got, inverse_normal_cdf_np(np.array(ps))):
        assert g == pytest.approx(nd.inv_cdf(p), abs=1e-9) and h == pytest.approx(g, abs=1e-12)


def test_stratified_folds_balanced_and_holdout_disjoint(spark):
    rows = [(f"id{i}", 1 if i % 7 == 0 else 0) for i in range(703)]
    df = spark.createDataFrame(rows, "ID string, clicked int").repartition(3)
    folds = smp.stratified_folds(df).groupBy("clicked", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in folds if r["clicked"] == y]
        assert max(counts) - min(counts) <= 1
    split = smp.hash_split(df).cache()
    assert split.count() == 703 and split.select("ID").distinct().count() == 703


def test_downsample_negatives_counts(spark):
    rows = [(f"id{i}", 1 if i < 10 else 0) for i in range(100)] + [("only_neg", 0)]
    df = spark.createDataFrame(rows, "ID string, clicked int")
    out = smp.downsample_negatives(df).groupBy("clicked").count().collect()
    assert {r["clicked"]: r["count"] for r in out} == {1: 10, 0: 20}


def test_first_in_hash_order_brute_force(spark):
    import hashlib
    keys = [f"row-{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "ID string").repartition(4)

    def h(k):
        return int(hashlib.md5(("s:" + k).encode()).hexdigest()[:8], 16)

    order = sorted(keys, key=lambda k: (h(k), k))
    for n in (1, 7, 500, 1999, 2000, 5000):
        got = {r["ID"] for r in smp.first_in_hash_order(df, n, "ID", "s:").collect()}
        assert got == set(order[:n])

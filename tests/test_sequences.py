"""History operators against brute-force Python versions and worked examples."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ctrlane.functions import sequences as sq


def brute_token_features(a):
    n = len(a)
    if n == 0:
        return dict(seq_len=0, uniq_cnt=0, uniq_ratio=0.0, top1_id=0, top1_share=0.0, top2_share=0.0,
                    last_id=0, rep_run_max=0, entropy=0.0, decayed_unique=0.0)
    c = Counter(a)
    first = {}
    for i, t in enumerate(a):
        first.setdefault(t, i)
    order = sorted(c, key=lambda t: (-c[t], first[t]))
    run = best = 1
    for i in range(1, n):
        run = run + 1 if a[i] == a[i - 1] else 1
        best = max(best, run)
    last = {t: i for i, t in enumerate(a)}
    return dict(seq_len=n, uniq_cnt=len(c), uniq_ratio=len(c) / n, top1_id=order[0], top1_share=c[order[0]] / n,
                top2_share=(c[order[1]] / n) if len(order) > 1 else 0.0, last_id=a[-1], rep_run_max=best,
                entropy=-sum((v / n) * math.log(v / n + 1e-12) for v in c.values()),
                decayed_unique=sum(2 ** (-(n - 1 - last[t]) / 10) for t in c))


def test_parse_tokens_skips_malformed(spark):
    rows = [(" 3, x,,-4,1.5,+7",), (None,), ("",), ("   ",), ("99999999999999999999,5",), ("1,2,",)]
    df = spark.createDataFrame(rows, "seq string").select(sq.parse_tokens("seq").alias("a"))
    assert [r["a"] for r in df.collect()] == [[3, -4, 7], [], [], [], [5], [1, 2]]


def test_token_features_worked_example_and_empty(spark):
    df = spark.createDataFrame([([3, 3, 7, 3, 9],), ([],)], "a array<bigint>")
    got = [r["f"].asDict() for r in df.select(sq.token_features("a").alias("f")).collect()]
    assert got[0]["seq_len"] == 5 and got[0]["uniq_cnt"] == 3 and got[0]["top1_id"] == 3
    assert round(got[0]["entropy"], 6) == 0.950271 and round(got[0]["decayed_unique"], 6) == 2.803584
    assert all(v == 0 for v in got[1].values())


def test_token_features_match_brute_force(spark):
    rng = random.Random(7)
    lists = [[rng.randint(-3, 12) for _ in range(rng.randint(0, 60))] for _ in range(200)]
    lists.append([5] * 14441)  # one very long history
    df = spark.createDataFrame([(i, a) for i, a in enumerate(lists)], "i int, a array<bigint>").repartition(5)
    got = {r["i"]: r["f"].asDict() for r in df.select("i", sq.token_features("a").alias("f")).collect()}
    for i, a in enumerate(lists):
        exp = brute_token_features(a)
        for k, v in exp.items():
            assert got[i][k] == pytest.approx(v, rel=1e-9, abs=1e-12), (i, k)


def test_series_stats_worked_example_and_empty(spark):
    df = spark.createDataFrame([("3,3,7,3,9",), (None,)], "seq string")
    rows = df.select(sq.parse_series("seq").alias("x")).select(sq.series_stats("x").alias("s")).select("s.*").collect()
    r = rows[0]
    assert (r["seq_sum"], r["seq_mean"], r["seq_diff_mean"], r["seq_last_diff"]) == (25.0, 5.0, 1.5, 6.0)
    assert round(r["seq_std"], 6) == 2.529822 and round(r["seq_diff_std"], 6) == 3.840573
    assert round(r["seq_slope"], 6) == 1.2 and round(r["seq_last3_mean"], 6) == 6.333333
    e = rows[1]
    assert e["seq_len"] == 1 and all(e[k] == 0 for k in e.asDict() if k != "seq_len")


def test_series_stats_equal_brute_force():
    draw = np.random.default_rng(6)
    rows = [np.round(draw.normal(5, 40, n), draw.integers(0, 3)) for n in [0, 1, 2, 3, 0, 21, 400, 1, 19, 0]]
    found = sq.series_feature_batch(np.concatenate(rows), np.cumsum([0, *map(len, rows)]))
    for i, x in enumerate(rows):
        d, n = np.diff(x), len(x)
        place = np.arange(n) - (n - 1) / 2
        expected = {"seq_len": n, "seq_nonzero": np.count_nonzero(x)}
        if n:
            expected |= {"seq_mean": x.mean(), "seq_std": x.std(), "seq_min": x.min(), "seq_max": x.max(), "seq_last": x[-1], "seq_sum": x.sum(),
                         "seq_slope": (place * (x - x.mean())).sum() / ((place ** 2).sum() + 1e-9)}
            expected |= {f"seq_last{k}_{f}": getattr(x[-k:], f)() for k in sq.RECENT for f in ("mean", "std")}
        if n > 1:
            expected |= {"seq_diff_mean": d.mean(), "seq_diff_std": d.std(), "seq_last_diff": d[-1]}
        for name, column in found.items():
            assert column[i] == pytest.approx(expected.get(name, 0), rel=1e-9, abs=1e-9), (i, name)


def test_hashed_bag_buckets_and_sum(spark):
    df = spark.createDataFrame([([12, -4, 12, 0],), ([],)], "a array<bigint>")
    h = [r["h"] for r in df.select(sq.hashed_bag(128)("a").alias("h")).collect()]
    expected = [0.0] * 128
    for t in [12, -4, 12, 0]:
        b = int.from_bytes(hashlib.blake2b(str(t).encode(), digest_size=8).digest(), "big") % 128
        expected[b] += 0.25
    assert h[0] == pytest.approx(expected) and sum(h[0]) == pytest.approx(1.0)
    assert h[1] == [0.0] * 128


def test_vocab_ratios_brute_force(spark):
    vocab = [9, 1, 4]
    df = spark.createDataFrame([([1, 4, 4, 7],), ([],), ([2],)], "a array<bigint>")
    got = [r["r"] for r in df.select(sq.vocab_ratios(vocab)("a").alias("r")).collect()]
    assert got == [[0.0, 0.25, 0.5], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_padded_tokens_and_row_profile(spark):
    df = spark.createDataFrame([([5, 150, -1],), ([],), ([2, 2],)], "a array<bigint>")
    pad = df.select(*sq.pad_tokens(F.col("a"), max_len=4)).collect()
    assert pad[0]["tokens"] == [5, 100, 100, 101] and pad[1]["length"] == 1
    prof = df.select(*sq.row_profile(F.col("a"))).collect()
    assert prof[1]["length"] == 0 and prof[1]["is_increasing"] is False and prof[1]["mean"] is None
    assert prof[2]["is_increasing"] and prof[2]["is_decreasing"] and prof[2]["dup_ratio"] == 0.5


def test_long_batches_are_taken_in_parts():
    rows = pa.array([[3, 3, 1], [], [7] * 9, [2, -5], [], [4]], pa.list_(pa.int64()))
    seen = []

    def kernel(values, offsets):
        seen.append(len(values))
        return pa.array(np.add.reduceat(np.append(values, 0), offsets[:-1]) * (np.diff(offsets) > 0))

    assert sq.in_parts(kernel, rows, 4).to_pylist() == [7, 0, 63, -3, 0, 4]
    assert seen == [3, 9, 3]
    assert len(sq.in_parts(kernel, rows.slice(0, 0))) == 0


def test_profile_and_asinh_equal_brute_force():
    draw = np.random.default_rng(3)
    rows = [draw.integers(-4, 9, n) for n in [0, 1, 2, 300, 0, 17]] + [np.array([2**61, 2**61, -2**62]), np.full(400, 354), np.arange(5)]
    flat, offsets = np.concatenate(rows).astype("i8"), np.cumsum([0, *map(len, rows)])
    found, squeezed = sq.profile_batch(flat, offsets), sq.asinh_batch(flat.astype(float), offsets)
    for i, x in enumerate(rows):
        got, last = {name: column[i] for name, column in found.items()}, np.clip(np.arcsinh(x[-256:].astype(float)), -30, 30)
        assert (got["length"], got["sum"]) == (len(x), sum(x.tolist()))
        assert [c[i] for c in squeezed.values()] == pytest.approx([len(last), last.mean() if len(x) else 0, last.std() if len(x) else 0])
        assert (got["is_increasing"], got["is_decreasing"]) == (len(x) > 0 and all(np.diff(x) >= 0), len(x) > 0 and all(np.diff(x) <= 0))
        if len(x):
            assert [got[c] for c in ("mean", "std", "min", "max")] == pytest.approx([x.mean(), x.std(), x.min(), x.max()])
            assert got["unique_ratio"] == len(set(x.tolist())) / len(x)
        else:
            assert all(got[c] is np.ma.masked for c in ("mean", "std", "min", "max", "unique_ratio", "dup_ratio"))
    with pytest.raises(OverflowError):
        sq.profile_batch(np.array([2**62, 2**62]), np.array([0, 2]))


def test_parsed_numbers_do_not_depend_on_how_a_text_is_parsed(spark):
    # Each piece alone, and all in one text that also has pieces of every other kind.
    pieces = ["7", " 8 ", "+3", "-0", "1.5", ".5", "5.", "1e3", "1e400", "x", "", "NaN", "2f", "\t4", "6\n", "\x009", "5\x7f", "99999999999999999999"]
    df = spark.createDataFrame([(p,) for p in [*pieces, ",".join(pieces)]], "seq string")
    rows = df.select(sq.parse_tokens("seq"), sq.parse_series("seq", empty_as_zero=False)).collect()
    assert [sum((r[i] for r in rows[:-1]), []) for i in (0, 1)] == list(rows[-1])
    assert rows[-1][0] == [7, 8, 3, 0, 4, 6]

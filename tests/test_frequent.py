"""Most frequent values, against plain counts."""

import random
from collections import Counter

import pytest
from ctrlane.operators.profiling import frequent_values, top_values


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    few = [draw.choice("abc") if draw.random() < 0.9 else None for _ in range(4000)]
    skewed = [f"v{int(draw.paretovariate(0.4)) if draw.random() < 0.5 else draw.randint(10**6, 10**9)}" for _ in range(4000)]
    unique = [f"u{i // 2}" for i in range(4000)]
    return list(zip(few, skewed, unique))


@pytest.mark.parametrize("tracked", [50, 500, 10_000])
def test_counts_are_exact_for_any_sketch_size(spark, rows, tracked):
    found = frequent_values(spark.createDataFrame(rows, "few string, skewed string, `the unique` string").repartition(5), ["few", "skewed", "the unique"], 4, tracked)
    counts = Counter()
    for r in found.collect():
        assert (r.column, r.value) not in counts
        counts[r.column, r.value] = r["count"]
    for i, column in enumerate(("few", "skewed", "the unique")):
        own = Counter(r[i] for r in rows)
        assert all(own[value] == n for (c, value), n in counts.items() if c == column)
        fourth = sorted(own.values())[-4:][0]
        assert {value for value, n in own.items() if n >= fourth} <= {value for c, value in counts if c == column}


def test_top_values_rank_ties_by_text(spark):
    values = [(-0.0, "b", 1), (0.0, "a", 1), (float("nan"), None, 2), (1.5, None, 2), (None, "é", 3)]
    found = top_values(spark.createDataFrame(values, "x double, t string, n int"), ["x", "t", "n"], 3)
    assert sorted(map(tuple, found.collect())) == [
        ("n", 1, "1", 2), ("n", 2, "2", 2), ("n", 3, "3", 1), ("t", 1, None, 2), ("t", 2, "a", 1), ("t", 3, "b", 1),
        ("x", 1, "0.0", 2), ("x", 2, "1.5", 1), ("x", 3, "NaN", 1)]
    assert top_values(spark.createDataFrame([], "x double"), ["x"]).count() == 0

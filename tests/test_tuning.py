"""Tuning that ends in time."""

import time

import pytest

from ctrlane.operators import models as ml


@pytest.fixture(scope="module")
def folded(spark):
    rows = [(i % 17 / 17, (i * 7) % 23 / 23, int((i % 17 > 8) != (i % 11 == 0)), i % 3) for i in range(300)]
    return spark.createDataFrame(rows, "a double, b double, clicked int, fold int")


def test_deadline_ends_all_but_the_first_trial(spark, folded):
    rows, best = ml.tune_until(folded, ["a", "b"], seconds=1, trials=50, base=ml.TreeParams(max_iter=8), parallelism=3)
    assert 1 <= len(rows) < 50 and [r["trial"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0]["state"] == "complete" and all(r["started_s"] < 1 for r in rows[1:])
    assert all((r["score"] is None) == (r["state"] != "complete") and r["ended_s"] >= r["started_s"] for r in rows)
    top = max((r for r in rows if r["score"] is not None), key=lambda r: (r["score"], -r["trial"]))
    assert [r for r in rows if r["best"]] == [top] and top["params"] == best
    time.sleep(1)
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()


def test_without_a_deadline_all_trials_start_and_failures_are_kept(spark, folded, monkeypatch):
    real, calls = ml.sample_params, []

    def some_fail(*args):
        calls.append(1)
        params = real(*args)
        params.max_depth = -1 if len(calls) == 2 else 2
        return params

    monkeypatch.setattr(ml, "sample_params", some_fail)
    rows, _ = ml.tune_until(folded, ["a", "b"], trials=5, base=ml.TreeParams(max_iter=2))
    assert len(rows) == 5 and rows[1]["state"] == "failed" and rows[1]["error"]
    assert {r["state"] for r in rows} <= {"complete", "pruned", "failed"}
    monkeypatch.setattr(ml, "sample_params", lambda *a: ml.TreeParams(max_depth=-1))
    with pytest.raises(RuntimeError):
        ml.tune_until(folded, ["a", "b"], trials=2)

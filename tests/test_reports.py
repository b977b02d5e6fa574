"""Jobs whose results are checked against brute force or against the jobs that they build on."""

import math
import os

import pytest
from ctrlane.jobs import encoding_jobs, stream_jobs
from ctrlane.operators import models as ml
from ctrlane.sources.tables import read_table


def test_rounds_are_followed_past_a_bad_one():
    assert ml.follow_rounds([0.5, 0.4, 0.6, 0.6, 0.6, 0.6, 0.6, 0.9]) == [True, False, True, False, False, False, False]
    assert ml.follow_rounds([0.5, 0.50005, 0.5002]) == [True, False, True]


def test_encoding_bins(spark, sf001):
    coded = encoding_jobs.oof_target_encoding(spark, sf001).toPandas()
    got = {(r["column"], r["bin"]): r for r in encoding_jobs.oof_encoding_reliability(spark, sf001).collect()}
    expected = {}
    for c in encoding_jobs.CATEGORY_COLUMNS:
        te = sorted(coded[c + "_te"].round(9))
        for v in te:
            expected.setdefault((c, 10 * te.index(v) // len(te) + 1), []).append(v)
    assert {k: (r.rows, r.te_min, r.te_max) for k, r in got.items()} == {k: (len(v), v[0], v[-1]) for k, v in expected.items()}
    assert all(math.isclose(r.te_mean, sum(expected[k]) / r.rows) for k, r in got.items())


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_stream_enrichment_equals_the_batch_encoding(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    first = {r.ID: r for r in stream_jobs.enrich_arriving_impressions(spark, folder).collect()}
    batch = encoding_jobs.target_encode_test(spark, folder).collect()
    assert len(batch) == len(first) == read_table(spark, folder, "test_impressions").count()
    assert all(math.isclose(r[c], first[r.ID][c]) for r in batch for c in batch[0].asDict() if c != "ID")
    assert {r.ID: r for r in stream_jobs.enrich_arriving_impressions(spark, folder).collect()} == first

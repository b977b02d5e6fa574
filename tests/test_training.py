"""Training, early stopping, streaming and saved state, on made-up impressions with a planted signal."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ctrlane.functions.numeric import parse_number
from ctrlane.functions.sequences import parse_series
from ctrlane.jobs import drift_jobs, encoding_jobs, model_jobs, stream_jobs
from ctrlane.operators import models as ml
from ctrlane.sources.tables import append_run_metrics, read_table


@pytest.fixture(scope="module")
def planted(spark, sf001):
    """The small tables, with clicks that follow one feature and the test rows in several parts."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("typed_plan", "category_maps", "submission_template", "cleaning_plan", "column_recommendations"):
        read_table(spark, sf001, name).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    train = read_table(spark, os.path.join(os.path.dirname(sf001), "sf0.01"), "train_impressions")
    click = F.coalesce((F.crc32("ID") % 10 < 3).cast("int"), F.lit(0))
    train.withColumn("feat_d_1", (click + F.crc32(F.reverse("ID")) % 100 / 150).cast("float")).withColumn(
        "clicked", click.cast("tinyint")).write.parquet(f"{folder}/train_impressions.parquet")
    read_table(spark, sf001, "test_impressions").repartition(3).write.parquet(f"{folder}/test_impressions.parquet")
    return folder


def test_best_round_survives_a_bad_one():
    assert ml.best_round([5, 4, 4.5, 3, 2, 2.5, 2.6], patience=3) == 5
    assert ml.best_round([5, 4, 4.5, 4.6, 1], patience=2) == 2
    assert ml.best_round([5, 4.99, 4.98, 4], patience=9, min_gain=0.5) == 4


def test_early_stopped_trees_keep_the_best_rounds(spark):
    rows = [(i % 17 / 17, (i * 7) % 23 / 23, int((i % 17 > 8) != (i % 11 == 0))) for i in range(600)]
    df = spark.createDataFrame(rows, "a double, b double, clicked int")
    train, valid = df.where("b < 0.7"), df.where("b >= 0.7")
    params = ml.TreeParams(max_depth=2, max_iter=12, patience=12)
    model, n = ml.fit_trees(train, ["a", "b"], params, valid)
    full, _ = ml.fit_trees(train, ["a", "b"], params)
    ratio = train.where("clicked = 0").count() / train.where("clicked = 1").count()
    held = full.stages[0].transform(valid.withColumn("clicked", F.col("clicked").cast("double")).withColumn(
        "w", ml.class_weight_col("clicked", ratio)))
    losses = full.stages[1].evaluateEachIteration(held)
    assert n == ml.best_round(losses, 12) == len(model.stages[1].trees)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    model.write().save(path)
    again = type(model).load(path)
    assert [r.p for r in ml.predict(again, valid, []).collect()] == [r.p for r in ml.predict(model, valid, []).collect()]


def test_folds_of_time_share_one_feature_table(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(f"r{i}", i // 50, i % 7 / 7, int(i % 7 > 4)) for i in range(200)], "ID string, fold int, a double, clicked int")
    params = ml.TreeParams(max_depth=2, max_iter=2)
    found, _, trees = ml.cross_validate(rows.mapInArrow(count, rows.schema), ["a"], params, earlier_only=True)
    got = {r["ID"]: (r["fold"], r["p"]) for r in found.collect()}
    assert {i: f for i, (f, _) in got.items()} == {f"r{i}": i // 50 for i in range(50, 200)}
    assert seen.value == 200 and trees == [2, 2, 2]
    changed = rows.withColumn("clicked", F.when(F.col("fold") == 3, 1 - F.col("clicked")).otherwise(F.col("clicked")))
    again = ml.cross_validate(changed, ["a"], params, earlier_only=True)[0]
    assert {r["ID"]: (r["fold"], r["p"]) for r in again.collect()} == got
    assert ml.cross_validate(rows.where("fold = 0"), ["a"], params, earlier_only=True)[0].count() == 0


def test_stream_reads_every_part_once_and_resumes(spark, planted, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(stream_jobs, "complete_version", stop)
        stream_jobs.score_test_stream(spark, planted)
    ids = sorted(r.ID for r in read_table(spark, planted, "test_impressions").select("ID").collect())
    first = sorted(map(tuple, stream_jobs.score_test_stream(spark, planted).collect()))
    assert [i for i, _ in first] == ids
    assert sorted(map(tuple, stream_jobs.score_test_stream(spark, planted).collect())) == first


def test_tuned_submission_covers_the_template(spark, planted):
    found = model_jobs.tuned_trees_submission(spark, planted, trials=4)
    template = read_table(spark, planted, "submission_template")
    assert found.count() == template.count() and found.join(template, "ID", "left_anti").isEmpty()


def test_encoder_state_is_kept_per_input(spark, planted, sf001):
    one, other = encoding_jobs.target_encoding_state(spark, planted), encoding_jobs.target_encoding_state(spark, sf001)
    assert one.count() > 0 and other.count() > 0 and set(one.collect()) != set(other.collect())


def test_runs_are_written_apart(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "runs")
    for run, ap in (("1", 0.1), ("two", 0.2), ("1", 0.3)):
        table = append_run_metrics(spark, spark.createDataFrame([(ap, run)], "ap double, run_id string"), path)
    assert sorted(map(tuple, table.collect())) == [(0.2, "two"), (0.3, "1")]


def test_numbers_are_decimal(spark):
    texts = ["5f", "1d", "0x1p3", " 7 ", "1e2", "-.5", "3.", "", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [None, None, None, 7, 100, -0.5, 3, None, None, None]
    assert spark.sql("select '5f,2,1d,3.5' as s").select(parse_series("s")).first()[0] == [2, 3.5]


def test_drift_reports(spark, sf001):
    tokens = drift_jobs.history_token_drift(spark, sf001)
    row = tokens.agg(F.sum("train_share"), F.sum("test_share"), F.min("total_variation"), F.max("total_variation")).first()
    assert row[0] == pytest.approx(1) and row[1] == pytest.approx(1) and 0 <= row[2] == row[3] <= 1
    levels = drift_jobs.category_level_drift(spark, sf001)
    for r in levels.groupBy("column").agg(F.sum("train_share").alias("a"), F.sum("test_share").alias("b"), F.min("psi").alias("psi")).collect():
        assert r.a == pytest.approx(1) and r.b == pytest.approx(1) and r.psi >= 0

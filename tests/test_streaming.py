"""Stream scoring equals batch scoring, and a restart writes nothing twice."""

import os
import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from ctrlane.operators.joins import maybe_broadcast
from ctrlane.operators.models import assemble
from ctrlane.streaming.scoring import append_stream, score_frame, score_stream


def test_stream_matches_batch_and_resumes(spark):
    rows = [(f"r{i}", float(i % 7), float((i * 3) % 5), i % 2) for i in range(90)]
    df = spark.createDataFrame(rows, "ID string, a double, b double, clicked int")
    model = Pipeline(stages=[assemble(["a", "b"]), LogisticRegression(featuresCol="features", labelCol="clicked")]).fit(
        df.withColumn("clicked", F.col("clicked").cast("double")))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k in range(3):
        df.where(F.col("ID").substr(2, 3).cast("int") % 3 == k).select("ID", "a", "b").write.parquet(
            os.path.join(src, f"part{k}"))
    # Flatten the three folders into one folder of part files for the file source.
    flat = os.path.join(src, "flat")
    os.makedirs(flat)
    n = 0
    for k in range(3):
        for f in sorted(os.listdir(os.path.join(src, f"part{k}"))):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f"part{k}", f), os.path.join(flat, f"f{n}.parquet"))
                n += 1
    schema = df.select("ID", "a", "b").schema
    sink, ck = os.path.join(src, "sink"), os.path.join(src, "ck")
    first = score_stream(spark, flat, schema, lambda d: d, model, sink, ck)
    again = score_stream(spark, flat, schema, lambda d: d, model, sink, ck)
    batch = {r["ID"]: r["clicked"] for r in score_frame(df.select("ID", "a", "b"), model).collect()}
    got = [(r["ID"], r["clicked"]) for r in again.collect()]
    assert first.count() == 90 and len(got) == 90 and len({i for i, _ in got}) == 90
    for i, p in got:
        assert p == pytest.approx(batch[i], abs=1e-12)


def test_small_files_share_a_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.range(40, numPartitions=4)
    rows.write.parquet(f"{folder}/rows")
    for name, limit, batches in [("each", 1, 4), ("all", None, 1)]:
        found = append_stream(spark, f"{folder}/rows", rows.schema, lambda d: d, f"{folder}/{name}", f"{folder}/{name}-state", limit)
        assert sorted(r.id for r in found.collect()) == list(range(40))
        assert len([f for f in os.listdir(f"{folder}/{name}-state/commits") if f.isdigit()]) == batches


def test_a_small_lookup_is_broadcast_by_one_task(spark):
    table = spark.range(100).repartition(8).cache()
    lookup = maybe_broadcast(table)
    assert lookup.rdd.getNumPartitions() == 1 and lookup.count() == 100
    table.unpersist()

"""Iterative fits get few tasks, and the work before them keeps its own."""

from types import SimpleNamespace

from pyspark import TaskContext
from pyspark.sql import functions as F

from ctrlane.operators import models as ml


def test_features_are_made_before_rows_are_gathered_in_few_tasks(spark):
    task = F.udf(lambda _: float(TaskContext.get().partitionId()), "double")
    train = spark.range(40, numPartitions=4).select((F.col("id") % 2).alias("clicked"), task("id").alias("x"))

    def fit(data):
        assert data.rdd.getNumPartitions() == 1
        assert {r.features[0] for r in data.collect()} == {0, 1, 2, 3}
        return SimpleNamespace(getNumTrees=7)

    params = SimpleNamespace(estimator=lambda label: SimpleNamespace(fit=fit))
    assert ml.fit_trees(train, ["x"], params)[1] == 7


def test_network_is_fitted_in_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(ml, "Pipeline", lambda stages: SimpleNamespace(fit=lambda data: data.rdd.getNumPartitions()))
    train = spark.range(40, numPartitions=4).select((F.col("id") % 2).alias("clicked"), F.col("id").cast("double").alias("x"))
    assert ml.fit_mlp(train, ["x"]) == 1

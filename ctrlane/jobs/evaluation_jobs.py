"""Evaluation, calibration and blending jobs over stored model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.functions.numeric import clean_probability, nan_to_null, sigmoid
from ctrlane.jobs.common import job_dir
from ctrlane.operators import calibration as cal
from ctrlane.operators.metrics import binary_metrics
from ctrlane.sources.tables import read_table, write_csv, write_table

TREES, SEQUENCE = "trees", "sequence"


def predictions(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Prediction rows of one split; a null label on OOF rows counts as 0."""
    rows = read_table(spark, data_dir, "model_predictions").where(F.col("split") == split)
    if split == "oof":
        rows = rows.withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(0)).cast("tinyint"))
    return rows


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP, AUC, weighted and plain log loss and composite score per model and fold, and pooled."""
    oof = predictions(spark, data_dir, "oof").select("model", "fold", "clicked", "p")
    grouped = oof.unionByName(oof.withColumn("fold", F.lit(None).cast("int")))
    return binary_metrics(grouped, ["model", "fold"], "clicked", "p")



def _nan_null(p: str = "p"):
    return F.when(~F.isnan(F.col(p)), F.col(p))


def common_oof(spark: SparkSession, data_dir: str, cleaned: bool = True) -> DataFrame:
    """OOF rows of IDs that both models scored: ``(ID, clicked, p1, p2)``."""
    oof = predictions(spark, data_dir, "oof")
    prep = clean_probability("p") if cleaned else F.col("p")
    t = oof.where(F.col("model") == TREES).select("ID", "clicked", prep.alias("p1"))
    s = oof.where(F.col("model") == SEQUENCE).select("ID", prep.alias("p2"))
    return t.join(s, "ID")


def common_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two models' raw OOF predictions paired on the IDs both have."""
    pairs = common_oof(spark, data_dir, cleaned=False)
    return pairs.select("ID", F.col("clicked").cast("tinyint"), F.col("p1").alias("p_trees"),
                        F.col("p2").alias("p_sequence"))


def model_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman correlation of the models' OOF predictions on common non-NaN rows."""
    oof = predictions(spark, data_dir, "oof").where(~F.isnan("p"))
    t = oof.where(F.col("model") == TREES).select("ID", F.col("p").alias("p1"))
    s = oof.where(F.col("model") == SEQUENCE).select("ID", F.col("p").alias("p2"))
    n, rho = cal.spearman(t.join(s, "ID").cache(), "p1", "p2")
    return spark.createDataFrame([(n, rho)], "rows bigint, spearman double")


def _test_model_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test ID: mean non-NaN p of each model over its rows (folds)."""
    test = predictions(spark, data_dir, "test")
    return test.groupBy("ID").agg(
        F.avg(F.when(F.col("model") == TREES, _nan_null())).alias("p_trees"),
        F.avg(F.when(F.col("model") == SEQUENCE, _nan_null())).alias("p_sequence"))


def align_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's test prediction attached to every submission template ID."""
    template = read_table(spark, data_dir, "submission_template").select("ID")
    return template.join(_test_model_means(spark, data_dir), "ID", "left")


def fold_mean_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold-averaged test predictions per model, then averaged over available models."""
    test = predictions(spark, data_dir, "test").where(~F.isnan("p"))
    per_model = test.groupBy("ID", "model").agg(F.avg("p").alias("pm"))
    return per_model.groupBy("ID").agg(F.avg("pm").alias("p"), F.count(F.lit(1)).cast("int").alias("models"))


def logit_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight logit-space blend of the two models' fold-averaged test predictions."""
    m = _test_model_means(spark, data_dir)
    return m.select("ID", cal.logit_blend(F.col("p_trees"), F.col("p_sequence")).alias("p"))


def temperature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the temperature minimising OOF weighted log loss."""
    oof = predictions(spark, data_dir, "oof").select("model", "clicked", clean_probability("p").alias("p"))
    return cal.fit_temperature(oof, ["model"], "clicked", "p")


def platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic map of the logit per model and fold, fitted on the other folds."""
    oof = predictions(spark, data_dir, "oof").select(
        "model", "fold", "clicked", clean_probability("p").alias("p"))
    return cal.platt_fit(oof, "model", "fold", "clicked", "p")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing least-squares calibration of each model's OOF predictions."""
    oof = predictions(spark, data_dir, "oof").select(
        "model", "ID", "clicked", clean_probability("p").alias("p"))
    return cal.isotonic_fit(oof, "model", "clicked", "p", "ID").select("model", "ID", "p_calibrated")


def linear_blend_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of two models minimising OOF log loss on common rows (21-point grid)."""
    pairs = common_oof(spark, data_dir).cache()
    n = pairs.count()
    if n == 0:
        return spark.createDataFrame([(0.5, None, 0)], "w double, logloss double, rows bigint")
    weights = [round(i * 0.05, 10) for i in range(21)]
    ll = cal.linear_blend_logloss(pairs, weights).collect()
    best = min(((r["logloss"], r["w"]) for r in ll))
    return spark.createDataFrame([(best[1], best[0], n)], "w double, logloss double, rows bigint")


def search_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of two models maximising the composite OOF score (41-point grid)."""
    pairs = common_oof(spark, data_dir).cache()
    n = pairs.count()
    if n == 0:
        return spark.createDataFrame([(0.0, None, 0)], "w double, score double, rows bigint")
    weight, score = cal.best_blend(pairs, [round(i * 0.025, 10) for i in range(41)])
    return spark.createDataFrame([(weight, score, n)], "w double, score double, rows bigint")


def robust_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """A blend weight shrunk toward the better model, falling back to it when blending trails."""
    pairs = common_oof(spark, data_dir).cache()
    n = pairs.count()
    if n == 0:
        return spark.createDataFrame([(0.0, None, 0.0, False)], "w double, score double, rho double, fallback boolean")
    _, rho = cal.spearman(pairs, "p1", "p2")
    rho = rho if rho is not None else 0.0
    single = {r["w"]: r["score"] for r in cal.blend_grid_scores(pairs, [0.0, 1.0]).select("w", "score").collect()}
    w0 = 1.0 if single[1.0] > single[0.0] else 0.0
    lam = 5.0 * max(0.0, 1.0 - rho) / max(1.0, n ** 0.5)
    w, score = cal.best_blend(pairs, [round(0.1 + i * 0.025, 10) for i in range(33)], lambda w: lam * (w - w0) ** 2)
    fallback = score < single[w0] - 1e-6
    if fallback:
        w, score = w0, single[w0]
    return spark.createDataFrame([(w, score, rho, fallback)],
                                 "w double, score double, rho double, fallback boolean")


def fold_calibrated_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test probabilities calibrated by each fold's own map, averaged over folds, one per template ID.

    A fold whose out-of-fold rows have one class keeps its probabilities. IDs without a usable
    prediction get null. Saves the maps and the submission file.
    """
    out = job_dir(spark, "fold_calibrated_submission", data_dir)
    held, new = (predictions(spark, data_dir, split).where((F.col("model") == TREES) & F.col("fold").isNotNull()) for split in ("oof", "test"))
    write_table(cal.probability_map_fit(held.withColumn("p", clean_probability("p")), "fold"), f"{out}/maps")
    p = clean_probability("p")
    mapped = F.coalesce(sigmoid(F.col("a") * p + F.col("b")), p)
    usable = new.where(nan_to_null(F.col("p")).isNotNull()).join(F.broadcast(spark.read.parquet(f"{out}/maps")), "fold", "left")
    mean = usable.groupBy("ID").agg(F.avg(mapped).alias("clicked"))
    write_csv(read_table(spark, data_dir, "submission_template").select("ID").join(mean, "ID", "left"), f"{out}/submission")
    return spark.read.schema("ID string, clicked double").option("header", True).csv(f"{out}/submission")


def fold_stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's metrics spread over the folds of a seed, and over seeds.

    ``fold_std`` is the mean over seeds of the deviation within a seed, ``seed_std`` the
    deviation of the seeds' means. Missing values are left out.
    """
    names = ["ap", "wll", "score"]
    runs = read_table(spark, data_dir, "run_metrics").select("model", "seed", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in names])
    seeds = runs.unpivot(["model", "seed"], names, "metric", "value").groupBy("model", "metric", "seed").agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.stddev_samp("value").alias("spread"))
    return seeds.groupBy("model", "metric").agg(
        F.count("mean").alias("seeds"), F.sum("n").alias("n"), (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.avg("spread").alias("fold_std"), F.stddev_samp("mean").alias("seed_std"))

"""Training, tuning, scoring and submission jobs for click models."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.functions import sequences as sq
from ctrlane.functions.numeric import clean_probability, logit, sanitize, sigmoid
from ctrlane.jobs.common import job_dir, test_rows, train_rows
from ctrlane.operators import calibration as cal
from ctrlane.operators import models as ml
from ctrlane.operators import sampling as smp
from ctrlane.operators import scaling
from ctrlane.operators.impressions import CATEGORY_COLUMNS, ID, LABEL, float_columns
from ctrlane.operators.metrics import binary_metrics
from ctrlane.sources.tables import read_table, write_csv, write_table

TREE_ROUNDS = 60
CV_ROUNDS = 40


def cv_params(seed: int = 42, rounds: int = CV_ROUNDS) -> ml.TreeParams:
    """Settings for fold models: shallow, regularised trees that stay calibrated on small folds."""
    return ml.TreeParams(max_depth=4, min_instances=5, max_iter=rounds, seed=seed)


def feature_table(df: DataFrame, with_label: bool = True) -> tuple[DataFrame, list[str]]:
    """``ID[, clicked]`` plus sanitised float columns and numeric category codes."""
    floats = float_columns(df)
    cols = [ID] + ([LABEL] if with_label else [])
    return df.select(*cols, *ml.numeric_features(df, floats, CATEGORY_COLUMNS)), floats + CATEGORY_COLUMNS


def _split_sets(spark: SparkSession, data_dir: str):
    feats, names = feature_table(train_rows(spark, data_dir))
    split = smp.hash_split(feats).cache()
    tr = split.where("is_train").drop("is_train")
    va = split.where(~F.col("is_train")).drop("is_train")
    return tr, va, names


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the down-sampled 80% side, early-stopped on the 20% side.

    Saves the model and the chosen number of rounds; returns the validation
    rows with their predicted probability.
    """
    tr, va, names = _split_sets(spark, data_dir)
    sample = smp.downsample_negatives(tr)
    model, rounds = ml.fit_trees(sample, names, ml.TreeParams(max_iter=TREE_ROUNDS), valid=va)
    out = job_dir(spark, "fit_boosted_trees", data_dir)
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(rounds, TREE_ROUNDS)], "rounds int, max_rounds int").write.mode(
        "overwrite").parquet(f"{out}/rounds")
    return ml.predict(model, va, [ID, LABEL])


def boosting_round_curve(spark: SparkSession, data_dir: str, max_rounds: int = TREE_ROUNDS) -> DataFrame:
    """Validation metrics of the boosted trees round by round, up to the fourth round in a row without a gain.

    ``selected`` marks the last round that gained; the model is saved cut to that round.
    """
    tr, va, names = _split_sets(spark, data_dir)
    model, _ = ml.fit_trees(smp.downsample_negatives(tr), names, ml.TreeParams(max_iter=max_rounds))
    curve = ml.scores_by_round(model, va)
    gained = ml.follow_rounds([r["score"] for r in curve])
    best = max((i for i, g in enumerate(gained, 1) if g), default=max_rounds)
    short = PipelineModel([model.stages[0], ml.first_trees(model.stages[1], min(best, model.stages[1].getNumTrees))])
    short.write().overwrite().save(f"{job_dir(spark, 'boosting_round_curve', data_dir)}/model")
    return spark.createDataFrame([(r["round"], r["ap"], r["wll"], r["score"], g, r["round"] == best) for r, g in zip(curve, gained)],
                                 "round int, ap double, wll double, score double, improved boolean, selected boolean")


def _cv_sample(spark: SparkSession, data_dir: str, seed_salt: str = ""):
    feats, names = feature_table(train_rows(spark, data_dir))
    sample = smp.downsample_negatives(feats, salt="neg:" + seed_salt)
    folded = smp.stratified_folds(sample, k=5, salt="strat:" + seed_salt)
    return folded, names


def cross_validate_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model per stratified fold of the down-sampled rows.

    Writes fold metrics (per fold and pooled) and fold-averaged test
    predictions; returns every sampled row's out-of-fold prediction.
    """
    folded, names = _cv_sample(spark, data_dir)
    test, _ = feature_table(test_rows(spark, data_dir), with_label=False)
    oof, test_avg, rounds = ml.cross_validate(folded, names, cv_params(), test=test)
    out = job_dir(spark, "cross_validate_trees", data_dir)
    write_table(oof, f"{out}/oof")
    oof = spark.read.parquet(f"{out}/oof")
    write_table(ml.fold_metrics(oof), f"{out}/fold_metrics")
    write_table(test_avg, f"{out}/test_predictions")
    return oof.select(ID, F.col("fold").cast("int"), F.col(LABEL).cast("tinyint"), "p")


def time_fold_cross_validation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict each of ``k`` blocks of time by a model trained only on earlier impressions.

    Rows before the first block are never predicted. Writes metrics per fold and pooled.
    """
    feats, names = feature_table(train_rows(spark, data_dir))
    folds = smp.time_folds(train_rows(spark, data_dir, label=False).select(ID, "event_time"), k)
    # The folds' training rows are all rows before their block, so a row's own block says all.
    blocks = folds.where("role = 'valid'").select(ID, "fold")
    rows = feats.where(F.col(ID).isNotNull()).join(blocks, ID, "left").fillna(0, "fold")
    oof, _, _ = ml.cross_validate(rows, names, cv_params(), earlier_only=True)
    out = job_dir(spark, "time_fold_cross_validation", data_dir)
    write_table(oof.select(ID, F.col("fold").cast("int"), F.col(LABEL).cast("tinyint"), "p"), f"{out}/oof")
    oof = spark.read.parquet(f"{out}/oof")
    write_table(ml.fold_metrics(oof), f"{out}/fold_metrics")
    return oof


def _tuning_sample(spark: SparkSession, data_dir: str, pool: str):
    feats, names = feature_table(train_rows(spark, data_dir))
    pools = smp.tuning_pools(feats.select(ID, LABEL)).where(F.col("pool") == pool).drop("pool", LABEL)
    return feats.join(pools, ID), names


TRIAL_SCHEMA = ("trial int, max_depth int, step_size double, subsampling_rate double, feature_subset string, "
                "min_instances int, min_info_gain double, folds_run int, score double, pruned boolean, "
                "error string, is_best boolean")


def _trials_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    keys = [f.split()[0] for f in TRIAL_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[k] for k in keys) for r in rows], TRIAL_SCHEMA)


def tune_trees(spark: SparkSession, data_dir: str, trials: int = 40) -> DataFrame:
    """Random search of tree settings on the tuning pool, three stratified folds per trial.

    Returns all trials with their mean score, pruning and the best flag, and
    saves the best settings as JSON.
    """
    pool, names = _tuning_sample(spark, data_dir, "tune")
    folded = smp.stratified_folds(pool, k=3, salt="tune:")
    rows, best = ml.tune(folded, names, trials=trials)
    out = job_dir(spark, "tune_trees", data_dir)
    _save_json(spark, asdict(best), f"{out}/best_params")
    return _trials_frame(spark, rows)


def tune_until_deadline(spark: SparkSession, data_dir: str, seconds: float | None = 30, trials: int = 40) -> DataFrame:
    """Random search of tree settings on the tuning pool until a deadline, three stratified folds per trial.

    Returns the trials started so far and saves the best settings with their score.
    """
    pool, names = _tuning_sample(spark, data_dir, "tune")
    rows, best = ml.tune_until(smp.stratified_folds(pool, k=3, salt="tune:"), names, seconds, trials)
    score = next(r["score"] for r in rows if r["best"])
    _save_json(spark, {"params": asdict(best), "score": score}, f"{job_dir(spark, 'tune_until_deadline', data_dir)}/best_params")
    return spark.createDataFrame(
        [(r["trial"], r["started_s"], r["ended_s"], r["state"], r["score"], json.dumps(asdict(r["params"]), sort_keys=True), r["best"]) for r in rows],
        "trial int, started_s double, ended_s double, state string, score double, settings string, best boolean")


def _save_json(spark: SparkSession, obj: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(obj, sort_keys=True),)], "json string").coalesce(1).write.mode(
        "overwrite").text(path)


def tuned_trees_submission(spark: SparkSession, data_dir: str, trials: int = 40) -> DataFrame:
    """Tune on the tuning pool, cross-validate five folds on the final pool with
    early stopping, calibrate by temperature and submit one probability per template ID.
    """
    out = job_dir(spark, "tuned_trees_submission", data_dir)
    tune_pool, names = _tuning_sample(spark, data_dir, "tune")
    rows, best = ml.tune(smp.stratified_folds(tune_pool, k=3, salt="tune:"), names, trials=trials)
    best.max_iter = CV_ROUNDS
    final_pool, _ = _tuning_sample(spark, data_dir, "final")
    folded = smp.stratified_folds(final_pool, k=5)
    test, _ = feature_table(test_rows(spark, data_dir), with_label=False)
    oof, test_avg, rounds = ml.cross_validate(folded, names, best, test=test, early_stopping=True)
    write_table(oof, f"{out}/oof")
    oof = spark.read.parquet(f"{out}/oof").cache()
    metrics = ml.fold_metrics(oof)
    write_table(metrics, f"{out}/fold_metrics")
    temp = cal.fit_temperature(oof.select(LABEL, clean_probability("p").alias("p")), [], LABEL, "p").first()
    t = float(temp["temperature"])
    _save_json(spark, {"params": asdict(best), "temperature": t, "rounds": rounds}, f"{out}/best_params")
    calibrated = test_avg.select(ID, sigmoid(logit("p") / F.lit(t)).alias(LABEL))
    template = read_table(spark, data_dir, "submission_template").select(ID)
    sub = template.join(calibrated, ID, "left")
    write_csv(sub, f"{out}/submission")
    pooled = metrics.where(F.col("fold").isNull()).first()
    from ctrlane.sources.tables import append_run_metrics
    run = spark.createDataFrame([("tuned_trees", "tuned_trees_v1", 42, pooled["ap"], pooled["wll"],
                                  pooled["score"], t)],
                                "run_id string, version string, seed int, ap double, wll double, "
                                "score double, temperature double")
    append_run_metrics(spark, run, f"{job_dir(spark, 'run_metrics', data_dir)}/runs")
    return spark.read.option("header", True).csv(f"{out}/submission").select(
        ID, F.col(LABEL).cast("double").alias(LABEL))


def fit_code_dictionary(train: DataFrame, cols: list[str]) -> DataFrame:
    """One code per distinct training text per column (sorted order, 0-based)."""
    from pyspark.sql import Window
    long = train.select(*cols).unpivot([], cols, "column", "level").where(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy(F.col("level").cast("binary"))
    return long.select("column", "level", (F.row_number().over(w) - 1).alias("code"))


def apply_code_dictionary(df: DataFrame, codes: DataFrame, cols: list[str]) -> DataFrame:
    """Texts replaced by their codes; null or unseen → -1."""
    from ctrlane.operators.joins import maybe_broadcast
    table = maybe_broadcast(codes.cache())
    out = df
    for c in cols:
        sub = table.where(F.col("column") == c).select(F.col("level").alias("_lvl"), F.col("code").alias("_c"))
        out = (out.join(sub, out[c] == sub["_lvl"], "left")
               .withColumn(c, F.coalesce(F.col("_c"), F.lit(-1)).cast("double")).drop("_lvl", "_c"))
    return out


def hash_split_train_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash 80/20 split, fill nulls by type, fit boosted trees, write test probabilities.

    Validation metrics are written next to the predictions CSV (header ID,clicked).
    """
    train = train_rows(spark, data_dir)
    test = test_rows(spark, data_dir)
    floats = float_columns(train)
    strings = [c for c, t in train.dtypes if t == "string" and c not in (ID, "seq")]
    codes = fit_code_dictionary(train, strings)

    def prep(df: DataFrame, with_label: bool) -> DataFrame:
        base = df.select(ID, *([LABEL] if with_label else []), *strings,
                         *[sanitize(c, bound=None).alias(c) for c in floats])
        return apply_code_dictionary(base, codes, strings)

    feats = smp.hash_split(prep(train, True)).cache()
    names = floats + strings
    tr = smp.downsample_negatives(feats.where("is_train").drop("is_train"))
    va = feats.where(~F.col("is_train")).drop("is_train")
    model, rounds = ml.fit_trees(tr, names, ml.TreeParams(max_iter=TREE_ROUNDS), valid=va)
    out = job_dir(spark, "hash_split_train_score", data_dir)
    write_table(binary_metrics(ml.predict(model, va, [LABEL]), [], LABEL, "p"), f"{out}/validation_metrics")
    scored = ml.predict(model, prep(test, False), [ID]).select(ID, F.col("p").alias(LABEL))
    write_csv(scored, f"{out}/predictions")
    return spark.read.option("header", True).csv(f"{out}/predictions").select(
        ID, F.col(LABEL).cast("double").alias(LABEL))


def interaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorization machine over quantile bins of the top mutual-information columns
    plus the other columns sanitised; validated on the hash-split holdout."""
    train = train_rows(spark, data_dir).cache()
    floats = float_columns(train)
    edges = scaling.quantile_edges(train, floats, 32)
    binned = scaling.quantile_bin(train.select(ID, LABEL, *floats), edges, floats)
    mi = scaling.mutual_information(binned, {c: c + "_bin" for c in floats}).collect()
    ranked = sorted(((r["column"], r["mutual_info"]) for r in mi), key=lambda t: (-t[1], t[0]))
    selected = [c for c, _ in ranked[:40]]
    dense = [c for c in floats if c not in selected]
    data = binned.select(ID, LABEL, *[F.col(c + "_bin").alias(c + "_bin") for c in selected],
                         *[sanitize(c).alias(c) for c in dense])
    split = smp.hash_split(data).cache()
    tr = smp.downsample_negatives(split.where("is_train").drop("is_train"))
    va = split.where(~F.col("is_train")).drop("is_train")
    model = ml.fit_fm(tr, [c + "_bin" for c in selected], dense)
    return ml.predict(model, va, [ID, LABEL])


def sequence_mlp_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hidden-layer perceptron over normal scores and history features,
    validated on the hash-split holdout."""
    train = train_rows(spark, data_dir).cache()
    floats = float_columns(train)
    qn = scaling.QuantileNormalizer(floats).fit(train)
    scored = qn.transform(train.select(ID, LABEL, "seq", *floats))
    tok_names = [f.name for f in sq.TOKEN_FEATURES.fields]
    parsed = scored.select(ID, LABEL, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in floats],
                           sq.parse_tokens("seq").alias("a"), sq.parse_series("seq").alias("x"))
    with_hist = parsed.select(ID, LABEL, *floats, sq.token_features("a").alias("tf"),
                              sq.series_stats("x").alias("ss"))
    series_names = [f.name for f in with_hist.schema["ss"].dataType.fields]
    with_hist = with_hist.select(ID, LABEL, *floats, *[F.col(f"tf.{n}").alias(f"tok_{n}") for n in tok_names],
                                 *[F.col(f"ss.{n}").alias(f"ser_{n}") for n in series_names])
    feats = floats + [f"tok_{n}" for n in tok_names] + [f"ser_{n}" for n in series_names]
    data = with_hist.select(ID, LABEL, *[F.col(c).cast("double").alias(c) for c in feats])
    split = smp.hash_split(data).cache()
    tr = smp.downsample_negatives(split.where("is_train").drop("is_train"))
    va = split.where(~F.col("is_train")).drop("is_train")
    model, _ = ml.fit_mlp_early_stopped(tr.cache(), feats)
    return ml.predict(model, va, [ID, LABEL])


def fit_scoring_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit feature handling and boosted trees on train and save them as one pipeline."""
    feats, names = feature_table(train_rows(spark, data_dir))
    sample = smp.downsample_negatives(feats)
    model, _ = ml.fit_trees(sample, names, cv_params())
    model.write().overwrite().save(path)


def score_rows(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``(ID, p)`` for raw impression rows; raises if any row cannot be scored."""
    feats, _ = feature_table(df, with_label=False)
    return ml.predict(model, feats, [ID])


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test impression with a saved model, failing on any unscorable row."""
    path = f"{job_dir(spark, 'batch_score', data_dir)}/model"
    fit_scoring_model(spark, data_dir, path)
    model = PipelineModel.load(path)
    scored = score_rows(model, test_rows(spark, data_dir)).cache()
    bad = scored.where(F.col("p").isNull() | F.isnan("p") | (F.col("p") < 0) | (F.col("p") > 1)).count()
    if bad:
        raise RuntimeError(f"{bad} test rows could not be scored")
    return scored


def seed_sweep(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Cross-validated trees under several seeds; each run's metrics appended to the
    run table; runs ranked by pooled score."""
    from ctrlane.sources.tables import append_run_metrics
    runs_path = f"{job_dir(spark, 'seed_sweep', data_dir)}/runs"
    for seed in seeds:
        folded, names = _cv_sample(spark, data_dir, seed_salt=str(seed))
        oof, _, _ = ml.cross_validate(folded, names, cv_params(seed=seed))
        oof = oof.cache()
        m = binary_metrics(oof, [], LABEL, "p").first()
        t = cal.fit_temperature(oof.select(LABEL, clean_probability("p").alias("p")), [], LABEL, "p").first()
        run = spark.createDataFrame([(f"seed-{seed}", "cv_trees", seed, m["ap"], m["wll"], m["score"],
                                      float(t["temperature"]))],
                                    "run_id string, version string, seed int, ap double, wll double, "
                                    "score double, temperature double")
        append_run_metrics(spark, run, runs_path)
    from pyspark.sql import Window
    table = spark.read.schema(run.schema).parquet(runs_path).select(*run.columns)
    return table.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "seed")).cast("int"))


def append_run_metrics(spark: SparkSession, data_dir: str, run_id: str = "model_predictions",
                       version: str = "v1", seed: int = 0) -> DataFrame:
    """One row of pooled 'trees' metrics and temperature appended to the run table,
    replacing an earlier row of the same run."""
    from ctrlane.jobs.evaluation_jobs import prediction_metrics, temperature_scaling
    from ctrlane.sources.tables import append_run_metrics as append
    pm = prediction_metrics(spark, data_dir).where((F.col("model") == "trees") & F.col("fold").isNull()).first()
    ts = temperature_scaling(spark, data_dir).where(F.col("model") == "trees").first()
    run = spark.createDataFrame([(run_id, version, seed, pm["ap"], pm["wll"], pm["score"], ts["temperature"])],
                                "run_id string, version string, seed int, ap double, wll double, "
                                "score double, temperature double")
    return append(spark, run, f"{job_dir(spark, 'append_run_metrics', data_dir)}/runs")


def reshard_train_parts(spark: SparkSession, data_dir: str, rows_per_file: int = 200_000) -> DataFrame:
    """Raw training impressions rewritten as Snappy parts of bounded size, recounted."""
    from ctrlane.sources.tables import reshard
    return reshard(read_table(spark, data_dir, "train_impressions"),
                   f"{job_dir(spark, 'reshard_train_parts', data_dir)}/parts", rows_per_file)

"""Click models on MLlib: boosted trees, a factorization machine and an MLP.

Models train on Spark (``GBTClassifier``, ``FMClassifier``,
``MultilayerPerceptronClassifier``); the driver only loops over folds,
seeds and tuning trials and keeps their metrics.  MLlib's trees reject NaN,
so features are sanitised first.  Positive-class weights and down-sampling
make outputs class-balanced scores, not calibrated click rates.
"""

from __future__ import annotations

import random
import statistics
import threading
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import reduce

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (FMClassifier, GBTClassificationModel, GBTClassifier,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrlane.functions.numeric import parse_number, sanitize
from ctrlane.operators.metrics import binary_metrics
from ctrlane.session import pin

LABEL = "clicked"
#: Rows that a task of an iterative fit has at least, where there are so many.
ROWS_PER_TASK = 20_000


def numeric_features(df: DataFrame, float_cols: Sequence[str], code_cols: Sequence[str] = ()) -> list[Column]:
    """Model-safe features: floats sanitised (missing and non-finite → 0,
    clipped to ±1e6); category texts read as numbers with missing → -1."""
    return ([sanitize(c).alias(c) for c in float_cols]
            + [F.coalesce(parse_number(c), F.lit(-1.0)).alias(c) for c in code_cols])


def class_weight_col(label: str, pos_weight: float) -> Column:
    return F.when(F.col(label) == 1, F.lit(float(pos_weight))).otherwise(F.lit(1.0))


@dataclass
class TreeParams:
    """Boosted-tree settings (XGBoost names mapped onto MLlib)."""
    max_depth: int = 8            # max_depth
    step_size: float = 0.05       # eta
    subsampling_rate: float = 0.8  # subsample
    feature_subset: str = "0.8"   # colsample_bytree
    min_instances: int = 1        # min_child_weight
    min_info_gain: float = 0.0    # gamma
    max_iter: int = 60
    patience: int = 20
    seed: int = 42
    extra: dict = field(default_factory=dict)

    def estimator(self, features: str = "features", label: str = LABEL, weight: str | None = "w") -> GBTClassifier:
        kw = dict(featuresCol=features, labelCol=label, maxDepth=self.max_depth, stepSize=self.step_size,
                  subsamplingRate=self.subsampling_rate, featureSubsetStrategy=self.feature_subset,
                  minInstancesPerNode=self.min_instances, minInfoGain=self.min_info_gain,
                  maxIter=self.max_iter, seed=self.seed, maxBins=64)
        if weight:
            kw["weightCol"] = weight
        return GBTClassifier(**kw)


def positive_probability(name: str = "p") -> Column:
    return vector_to_array("probability")[1].alias(name)


def assemble(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")


def few_tasks(data: DataFrame, rows: int) -> DataFrame:
    """Persisted rows in as many tasks as they are worth in an iterative fit, whose every pass has an exchange per task.

    More than two tasks a core would only add to the cost of each pass, however many rows there are.
    ``data`` should be computed and persisted or stored. Otherwise these tasks would also do all the work before it.
    """
    most = 2 * data.sparkSession.sparkContext.defaultParallelism
    return data.coalesce(max(1, min(rows // ROWS_PER_TASK, most))).persist()


def best_round(losses: Sequence[float], patience: int = 20, min_gain: float = 0.0) -> int:
    """Number of rounds with the lowest validation loss, looking no further than ``patience``
    rounds past the last one that gained more than ``min_gain``."""
    best, at = float("inf"), 0
    for i, loss in enumerate(losses, 1):
        if loss < best - min_gain:
            best, at = loss, i
        elif i - at >= patience:
            break
    return max(at, 1)


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The boosted model after its first ``n`` rounds."""
    jvm, gateway, full = SparkContext._active_spark_context._jvm, SparkContext._active_spark_context._gateway, model._java_obj
    trees = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(jvm.double, n)
    for i in range(n):
        trees[i], weights[i] = full.trees()[i], full.treeWeights()[i]
    short = GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        full.uid(), trees, weights, full.numFeatures(), full.numClasses()))
    short._resetUid(model.uid)
    return model._copyValues(short)


def fit_trees(train: DataFrame, feature_cols: Sequence[str], params: TreeParams,
              valid: DataFrame | None = None, label: str = LABEL):
    """Fit assembler + GBT with positive weight ``neg/pos`` of ``train``.

    With ``valid``, all rounds are fitted and the model keeps those up to the best validation
    loss (see :func:`best_round`), so one bad round doesn't end the training. Rows that have
    a ``features`` vector are taken as they are, by the model too. Returns the fitted
    ``PipelineModel`` and the number of trees kept.
    """
    counts = train.groupBy(label).count().collect()
    pos = sum(r["count"] for r in counts if r[label] == 1)
    neg = sum(r["count"] for r in counts if r[label] != 1)
    vectors = PipelineModel([] if "features" in train.columns else [assemble(feature_cols)])

    def ready(df: DataFrame) -> DataFrame:
        weight = class_weight_col(label, neg / max(1, pos)).alias("w")
        return vectors.transform(df).select("features", F.col(label).cast("double").alias(label), weight)

    made = ready(train)
    if "features" not in train.columns:
        made = made.persist()
        made.count()
    data = few_tasks(made, pos + neg)
    try:
        trees = params.estimator(label=label).fit(data)
        if valid is not None:
            losses = trees.evaluateEachIteration(ready(valid))
            trees = first_trees(trees, best_round(losses, params.patience))
    finally:
        data.unpersist()
        made.unpersist()
    return PipelineModel([*vectors.stages, trees]), trees.getNumTrees


def follow_rounds(scores: Sequence[float], patience: int = 3, min_gain: float = 1e-4) -> list[bool]:
    """For each round whether it gained more than ``min_gain`` on the last that did.

    Ends with the round that is one more than ``patience`` without a gain in a row.
    """
    gained, best, since = [], None, 0
    for score in scores:
        gained.append(best is None or score - best > min_gain)
        best, since = (score, 0) if gained[-1] else (best, since + 1)
        if since > patience:
            break
    return gained


def scores_by_round(model: PipelineModel, valid: DataFrame, patience: int = 3, min_gain: float = 1e-4,
                    block: int = 10, label: str = LABEL) -> list[dict]:
    """``ap``, ``wll`` and ``score`` on ``valid`` of the model's first 1, 2, ... trees.

    Each tree is applied once. Rounds are scored in blocks until :func:`follow_rounds` stops.
    """
    vectors, boosted = model.stages
    rows, trees = vectors.transform(valid).select(label, "features"), boosted.trees
    for i, tree in enumerate(trees):
        rows = tree.setPredictionCol(f"_t{i}").transform(rows)
    steps = F.array(*[F.col(f"_t{i}") * w for i, w in enumerate(boosted.treeWeights)])
    rows, found = rows.select(label, steps.alias("steps")).persist(), []
    for done in range(0, len(trees), block):
        margins = F.transform(F.sequence(F.lit(done + 1), F.lit(min(done + block, len(trees)))), lambda r: F.struct(
            r.alias("round"), F.aggregate(F.slice("steps", 1, r), F.lit(0.0), lambda a, x: a + x).alias("margin")))
        scored = rows.select(label, F.explode(margins).alias("m")).select(
            label, "m.round", (1 - 1 / (1 + F.exp(2 * F.col("m.margin")))).alias("p"))
        found += sorted((r.asDict() for r in binary_metrics(scored, ["round"], label, "p").collect()), key=lambda r: r["round"])
        if len(follow_rounds([r["score"] for r in found], patience, min_gain)) < len(found):
            break
    rows.unpersist()
    return found


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    return model.transform(df).select(*keep, positive_probability())


def cross_validate(sample: DataFrame, feature_cols: Sequence[str], params: TreeParams,
                   fold_col: str = "fold", label: str = LABEL, key: str = "ID",
                   test: DataFrame | None = None, early_stopping: bool = False, parallelism: int = 5,
                   earlier_only: bool = False):
    """One model per fold, fitted on the other folds.

    With ``earlier_only``, a model is fitted on the lower folds alone, and fold 0 is never predicted. Returns (out-of-fold predictions ``(key, fold, label, p)``, fold-averaged
    test predictions ``(key, p)`` or None, list of tree counts).
    """
    # Every job of every fit ships its rows' lineage, so vectors are made and pinned once.
    vectors = assemble(feature_cols)
    sample = pin(vectors.transform(sample).select(key, fold_col, label, "features")).persist()
    folds = sorted(r[0] for r in sample.select(fold_col).distinct().collect())
    if earlier_only:
        folds = [f for f in folds if f > 0]
    test = vectors.transform(test).select(key, "features") if test is not None else None

    def run_fold(f):
        tr = sample.where(F.col(fold_col) < f if earlier_only else F.col(fold_col) != f)
        va = sample.where(F.col(fold_col) == f)
        model, n = fit_trees(tr, feature_cols, params, valid=va if early_stopping else None, label=label)
        oof_part = predict(model, va, [key, fold_col, label])
        test_part = predict(model, test, [key]).withColumn("_fold", F.lit(f)) if test is not None else None
        return n, oof_part, test_part

    # Fold models are independent: fit them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(folds)))) as pool:
        results = list(pool.map(run_fold, folds))
    rounds = [r[0] for r in results]
    oof_parts = [r[1] for r in results]
    test_parts = [r[2] for r in results if r[2] is not None]
    nothing = sample.where("false").select(key, fold_col, label, F.lit(0.0).alias("p"))
    oof = reduce(DataFrame.unionByName, oof_parts or [nothing])
    test_avg = None
    if test_parts:
        allt = test_parts[0]
        for part in test_parts[1:]:
            allt = allt.unionByName(part)
        test_avg = allt.groupBy(key).agg(F.avg("p").alias("p"))
    return oof, test_avg, rounds


def fold_metrics(oof: DataFrame, fold_col: str = "fold", label: str = LABEL) -> DataFrame:
    """Metrics per fold and pooled (fold null)."""
    data = oof.select(F.col(fold_col).cast("int").alias("fold"), label, "p")
    both = data.unionByName(data.withColumn("fold", F.lit(None).cast("int")))
    return binary_metrics(both, ["fold"], label, "p")


SEARCH_SPACE = {
    "max_depth": [3, 4, 5, 6, 7, 8],
    "step_size": (0.02, 0.3),
    "subsampling_rate": (0.6, 1.0),
    "feature_subset": ["0.6", "0.7", "0.8", "0.9", "all"],
    "min_instances": [1, 2, 5, 10, 20],
    "min_info_gain": (0.0, 0.01),
}


def sample_params(rng: random.Random, base: TreeParams) -> TreeParams:
    def draw(spec):
        if isinstance(spec, tuple):
            return rng.uniform(*spec)
        return rng.choice(spec)
    values = {k: draw(v) for k, v in SEARCH_SPACE.items()}
    return TreeParams(max_iter=base.max_iter, seed=base.seed, **values)


def tune(sample: DataFrame, feature_cols: Sequence[str], trials: int = 40, base: TreeParams | None = None,
         seed: int = 42, fold_col: str = "fold", label: str = LABEL, parallelism: int | None = None):
    """Seeded random search scored by mean composite score over the folds.

    Every trial runs its first two folds (trials in parallel threads, each
    fit a distributed Spark job).  A trial whose two-fold score is below the
    median of the earlier trials' two-fold scores is pruned; the rest run
    the remaining folds.  Decisions depend only on trial order, so reruns
    agree.  Failed trials are recorded, not raised.  Returns (trial rows,
    best TreeParams).
    """
    base = base or TreeParams(max_iter=20)
    rng = random.Random(seed)
    candidates = [sample_params(rng, base) for _ in range(trials)]
    folds = sorted(r[0] for r in sample.select(fold_col).distinct().collect())
    parallelism = parallelism or max(4, sample.sparkSession.sparkContext.defaultParallelism)
    sample = pin(assemble(feature_cols).transform(sample).select(fold_col, label, "features"))
    sample = sample.coalesce(max(1, sample.count() // ROWS_PER_TASK)).persist()

    def fit(i: int, fold_list) -> tuple[int, list[DataFrame], str | None]:
        """Predictions of trial ``i`` for each fold; they are computed later, all trials together."""
        try:
            parts = []
            for f in fold_list:
                model, _ = fit_trees(sample.where(F.col(fold_col) != f), feature_cols, candidates[i], label=label)
                held = predict(model, sample.where(F.col(fold_col) == f), [label])
                parts.append(held.select(F.lit(i).alias("trial"), F.lit(f).alias("part"), label, "p"))
            return i, parts, None
        except Exception as exc:
            return i, [], f"{type(exc).__name__}: {str(exc)[:200]}"

    def run_wave(pool: ThreadPoolExecutor, trial_list, fold_list) -> list[tuple[int, list[float], str | None]]:
        fitted = list(pool.map(lambda i: fit(i, fold_list), trial_list))
        parts = [p for _, ps, _ in fitted for p in ps]
        scores: dict = {}
        if parts:
            for r in binary_metrics(reduce(DataFrame.unionByName, parts), ["trial", "part"], label, "p").collect():
                scores.setdefault(r["trial"], []).append(r["score"])
        return [(i, scores.get(i, []), error) for i, _, error in fitted]

    scores: dict = {i: [] for i in range(trials)}
    errors: dict = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for i, got, err in run_wave(pool, range(trials), folds[:2]):
            scores[i], errors[i] = got, err
        pruned = {}
        for i in range(trials):
            earlier = [sum(scores[j]) / len(scores[j]) for j in range(i) if scores[j] and not errors[j]]
            mine = sum(scores[i]) / len(scores[i]) if scores[i] else None
            pruned[i] = (mine is not None and len(earlier) >= 3 and mine < statistics.median(earlier))
        rest = [i for i in range(trials) if not pruned[i] and not errors[i] and len(folds) > 2]
        for i, got, err in run_wave(pool, rest, folds[2:]):
            scores[i] = scores[i] + got
            errors[i] = err
    rows = []
    for i, p in enumerate(candidates):
        sc = scores[i]
        rows.append({"trial": i, "max_depth": p.max_depth, "step_size": p.step_size,
                     "subsampling_rate": p.subsampling_rate, "feature_subset": p.feature_subset,
                     "min_instances": p.min_instances, "min_info_gain": p.min_info_gain,
                     "folds_run": len(sc), "score": (sum(sc) / len(sc)) if sc else None,
                     "pruned": pruned[i], "error": errors[i]})
    complete = [r for r in rows if r["score"] is not None and not r["pruned"] and r["error"] is None]
    sample.unpersist()
    if not complete:
        raise RuntimeError(f"no trial ended well; the first error: {next(filter(None, errors.values()), None)}")
    best = max(complete, key=lambda r: (r["score"], -r["trial"]))
    for r in rows:
        r["is_best"] = r["trial"] == best["trial"]
    return rows, candidates[best["trial"]]


def tune_until(sample: DataFrame, feature_cols: Sequence[str], seconds: float | None = None, trials: int = 40,
               base: TreeParams | None = None, seed: int = 42, fold_col: str = "fold", label: str = LABEL,
               parallelism: int = 3) -> tuple[list[dict], TreeParams]:
    """Random search of tree settings that ends ``seconds`` after it begins.

    ``parallelism`` trials run side by side, few enough to end in time, each with a job tag of its own. None starts once the time is up;
    by then the jobs of all but the first trial are cancelled, and that one runs to its end. A
    later trial is pruned if its first two folds score below the median of those so far. Returns
    the started trials in order of start, with ``state`` complete, pruned, failed or stopped, and
    the settings of the best complete one; without any, an error is raised.
    """
    context, began = sample.sparkSession.sparkContext, time.monotonic()
    base, rng = base or TreeParams(max_iter=20), random.Random(seed)
    candidates = [sample_params(rng, base) for _ in range(trials)]
    folds = sorted(r[0] for r in sample.select(fold_col).distinct().collect())
    data = pin(assemble(feature_cols).transform(sample).select(fold_col, label, "features"))
    data = data.coalesce(max(1, data.count() // ROWS_PER_TASK)).persist()
    started, halfway, lock, search = [], [], threading.Lock(), uuid.uuid4().hex

    def late() -> bool:
        return seconds is not None and time.monotonic() - began >= seconds

    def tag(trial: int) -> str:
        return f"{search}-{trial}"

    def scores(params: TreeParams, held_folds: Sequence) -> list[float]:
        parts = []
        for f in held_folds:
            model, _ = fit_trees(data.where(F.col(fold_col) != f), feature_cols, params, label=label)
            parts.append(predict(model, data.where(F.col(fold_col) == f), [fold_col, label]))
        return [r["score"] for r in binary_metrics(reduce(DataFrame.unionByName, parts), [fold_col], label, "p").collect()]

    def run(_: int) -> None:
        with lock:
            if late() and started:
                return
            row = {"trial": len(started) + 1, "started_s": time.monotonic() - began, "params": candidates[len(started)], "score": None, "error": None}
            started.append(row)
        context.addJobTag(tag(row["trial"]))
        try:
            found = scores(row["params"], folds[:2])
            with lock:
                bad = row["trial"] > 1 and len(halfway) >= 3 and statistics.mean(found) < statistics.median(halfway)
                halfway.append(statistics.mean(found))
            if bad:
                row["state"] = "pruned"
            elif late() and row["trial"] > 1 and folds[2:]:
                row["state"] = "stopped"
            else:
                found += scores(row["params"], folds[2:]) if folds[2:] else []
                row |= {"state": "complete", "score": statistics.mean(found)}
        except Exception as error:
            row |= {"state": "stopped" if late() and row["trial"] > 1 else "failed", "error": f"{type(error).__name__}: {str(error)[:200]}"}
        finally:
            context.removeJobTag(tag(row["trial"]))
            row["ended_s"] = time.monotonic() - began

    with ThreadPoolExecutor(parallelism) as pool:
        running = {pool.submit(run, i) for i in range(trials)}
        while running:
            running = wait(running, 0.5).not_done
            if late():
                for row in started[1:]:
                    if "ended_s" not in row:
                        context.cancelJobsWithTag(tag(row["trial"]))
    data.unpersist()
    complete = [r for r in started if r["state"] == "complete"]
    if not complete:
        raise RuntimeError(f"no trial ended well; the first error: {next((r['error'] for r in started if r['error']), None)}")
    best = max(complete, key=lambda r: (r["score"], -r["trial"]))
    for row in started:
        row["best"] = row is best
    return started, best["params"]


def fit_fm(train: DataFrame, bin_cols: Sequence[str], dense_cols: Sequence[str], factor_size: int = 8,
           seed: int = 42, label: str = LABEL) -> PipelineModel:
    """Factorization machine over one-hot quantile bins plus dense features."""
    stages = []
    onehot = [f"{c}_oh" for c in bin_cols]
    if bin_cols:
        stages.append(OneHotEncoder(inputCols=list(bin_cols), outputCols=onehot, handleInvalid="keep",
                                    dropLast=False))
    stages.append(assemble(onehot + list(dense_cols)))
    stages.append(FMClassifier(featuresCol="features", labelCol=label, factorSize=factor_size,
                               maxIter=50, stepSize=0.01, regParam=0.1, seed=seed))
    data = train.withColumn(label, F.col(label).cast("double")).persist()
    data.count()
    model = Pipeline(stages=stages).fit(data)
    data.unpersist()
    return model


def fit_mlp(train: DataFrame, feature_cols: Sequence[str], hidden: Sequence[int] = (256, 128),
            seed: int = 42, label: str = LABEL, max_iter: int = 30) -> PipelineModel:
    """Standardised features into a two-hidden-layer perceptron."""
    stages = [assemble(feature_cols, "raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              MultilayerPerceptronClassifier(featuresCol="features", labelCol=label,
                                             layers=[len(feature_cols), *hidden, 2], maxIter=max_iter,
                                             seed=seed)]
    # The optimiser passes over the rows once per iteration: materialise them
    # so upstream feature work is not recomputed each time.
    made = train.withColumn(label, F.col(label).cast("double")).persist()
    data = few_tasks(made, made.count())
    model = Pipeline(stages=stages).fit(data)
    data.unpersist()
    made.unpersist()
    return model


def fit_mlp_early_stopped(train: DataFrame, feature_cols: Sequence[str], hidden: Sequence[int] = (256, 128),
                          seed: int = 42, label: str = LABEL, key: str = "ID",
                          candidates: Sequence[int] = (10, 20, 40)) -> tuple[PipelineModel, int]:
    """Pick the iteration count on an inner hash split of the training rows
    (least log loss), then refit on all training rows.  Returns (model, iterations)."""
    from ctrlane.operators.sampling import hash_split
    inner = hash_split(train, 0.8, key=key, salt="inner:").cache()
    fit_part = inner.where("is_train").drop("is_train")
    check = inner.where(~F.col("is_train")).drop("is_train")
    losses = []
    for it in candidates:
        model = fit_mlp(fit_part, feature_cols, hidden, seed, label, max_iter=it)
        row = binary_metrics(predict(model, check, [label]), [], label, "p", with_ranking=False).first()
        losses.append((row["logloss"], it))
    best = min(losses)[1]
    return fit_mlp(train, feature_cols, hidden, seed, label, max_iter=best), best

"""Streaming jobs: enrich and score test impressions file by file with frozen state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.functions import sequences as sq
from ctrlane.jobs.cleaning_jobs import _typed_plan
from ctrlane.jobs.common import job_dir, train_rows
from ctrlane.jobs.encoding_jobs import TE_M, save_encoder_state
from ctrlane.jobs.sequence_jobs import top_token_vocabulary
from ctrlane.operators import encoding as enc
from ctrlane.operators import models as ml
from ctrlane.operators import sampling as smp
from ctrlane.operators.impressions import CATEGORY_COLUMNS, ID, LABEL, SEQ
from ctrlane.plans.cleaning import apply_typed
from ctrlane.sources.tables import read_table, table_path, write_table
from ctrlane.sources.versions import complete_version, complete_versions, new_version
from ctrlane.streaming.scoring import append_stream, score_stream, typed_feature_columns


def frozen_state(spark: SparkSession, root: str, fit: Callable[[str], None]) -> str:
    """Folder of the state saved under ``root``; ``fit`` writes it to a given folder if there is none.

    Every run takes the first complete state, so it never changes once a stream has started. A
    stop while it is being saved leaves an incomplete one, which is passed over.
    """
    if not complete_versions(spark, root):
        path = new_version(root)
        fit(path)
        complete_version(spark, path)
    return complete_versions(spark, root)[0][0]


def fit_scoring_state(spark: SparkSession, data_dir: str, state_dir: str) -> None:
    """Save the typed plan, category maps and a model fitted on typed training rows."""
    write_table(read_table(spark, data_dir, "typed_plan"), f"{state_dir}/typed_plan")
    write_table(read_table(spark, data_dir, "category_maps"), f"{state_dir}/category_maps")
    plan = _typed_plan(spark, data_dir)
    maps = spark.read.parquet(f"{state_dir}/category_maps")
    train = train_rows(spark, data_dir)
    typed = apply_typed(train, plan, maps).join(train.select(ID, LABEL), ID)
    feats = [c for c in typed_feature_columns(typed) if c != LABEL]
    typed = typed.select(ID, LABEL, *[F.col(c).cast("double").alias(c) for c in feats]).persist()
    model, _ = ml.fit_trees(smp.downsample_negatives(typed), feats, ml.TreeParams(max_depth=4, min_instances=5, max_iter=30))
    typed.unpersist()
    model.write().save(f"{state_dir}/model")


def score_test_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test impressions read as a file stream, cleaned by the frozen typed plan,
    scored by the frozen model and appended to a checkpointed Parquet sink."""
    base = job_dir(spark, "score_test_stream", data_dir)
    state = frozen_state(spark, f"{base}/states", lambda path: fit_scoring_state(spark, data_dir, path))
    plan_rows = spark.read.parquet(f"{state}/typed_plan").withColumn("_row", F.monotonically_increasing_id())
    plan = [r.asDict() for r in sorted(plan_rows.collect(), key=lambda r: r["_row"])]
    maps = spark.read.parquet(f"{state}/category_maps")
    model = PipelineModel.load(f"{state}/model")
    schema = read_table(spark, data_dir, "test_impressions").schema
    out = score_stream(spark, table_path(data_dir, "test_impressions"), schema, lambda df: apply_typed(df, plan, maps), model,
                       sink_dir=f"{base}/sink", checkpoint_dir=f"{base}/checkpoint")
    return out.select(ID, F.col("clicked").cast("double"))


def enrich_arriving_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test impressions read as a file stream and enriched from state saved once from training.

    Adds target encodings, token statistics, the shares of the 50 most frequent training tokens
    and a 128-bucket hashed bag. Later runs use the saved state and never read training rows.
    """
    base = job_dir(spark, "enrich_arriving_impressions", data_dir)

    def fit(path: str) -> None:
        save_encoder_state(spark, data_dir, path)
        write_table(top_token_vocabulary(spark, data_dir), f"{path}/vocabulary")

    state = frozen_state(spark, f"{base}/states", fit)
    levels, rare = (spark.read.parquet(f"{state}/{name}") for name in ("levels", "rare_levels"))
    vocabulary = [r.token for r in spark.read.parquet(f"{state}/vocabulary").orderBy("rank").collect()]
    ratios, bag, encoded = sq.vocab_ratios(vocabulary), sq.hashed_bag(128), [c + "_te" for c in CATEGORY_COLUMNS]

    def enrich(rows: DataFrame) -> DataFrame:
        tokens = enc.apply_level_state(rows, levels, rare, CATEGORY_COLUMNS, TE_M).select(ID, *encoded, sq.parse_tokens(SEQ).alias("tokens"))
        return tokens.select(ID, *encoded, sq.token_features("tokens").alias("f"), ratios("tokens").alias("ratios"),
                             bag("tokens").alias("h")).select(ID, *encoded, "f.*", "ratios", "h")

    return append_stream(spark, table_path(data_dir, "test_impressions"), read_table(spark, data_dir, "test_impressions").schema,
                         enrich, f"{base}/sink", f"{base}/checkpoint")

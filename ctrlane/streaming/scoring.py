"""Stream scoring with frozen state.

Test impressions are read as a stream of Parquet files; each micro-batch is
cleaned by the frozen typed plan (a stateless projection plus a broadcast
join to the category codes) and scored by a saved model.  The file sink and
the checkpoint give exactly-once output: after a stop, a restart resumes
from the checkpoint, skips files already processed and never writes a row
twice.  Nothing is refitted on stream rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlane.operators.models import positive_probability
from ctrlane.sources.tables import is_folder

#: Size of the files that a batch of a stream takes; a larger file is a batch of its own.
BYTES_PER_BATCH = 256 << 20


def typed_feature_columns(typed: DataFrame, key: str = "ID") -> list[str]:
    """Model inputs of a typed table: every typed column but the key and timestamps."""
    return [f.name for f in typed.schema.fields
            if f.name != key and not isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]


def score_frame(typed: DataFrame, model: PipelineModel, key: str = "ID", out: str = "clicked") -> DataFrame:
    feats = typed_feature_columns(typed, key)
    ready = typed.select(key, *[F.col(c).cast("double").alias(c) for c in feats])
    return model.transform(ready).select(key, positive_probability(out))


def score_stream(spark: SparkSession, source: str, schema: T.StructType, clean, model: PipelineModel,
                 sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                 key: str = "ID") -> DataFrame:
    """Score a file stream; ``clean`` maps a (streaming) DataFrame of raw rows to typed rows."""
    return append_stream(spark, source, schema, lambda rows: score_frame(clean(rows), model, key),
                         sink_dir, checkpoint_dir, files_per_batch)


def append_stream(spark: SparkSession, source: str, schema: T.StructType, transform: Callable[[DataFrame], DataFrame],
                  sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream until the files present now are processed; return the sink contents.

    ``source`` is a Parquet file or a folder of parts. A batch takes files up to ``BYTES_PER_BATCH``,
    so that many small ones share the cost of a batch, or ``files_per_batch`` if given.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    folder, glob = (source, "*.parquet") if is_folder(spark, source) else os.path.split(source)
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", glob)
              .option(*limit).parquet(folder))
    scored = transform(stream)
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(sink_dir))
    query.awaitTermination()
    return spark.read.schema(scored.schema).parquet(sink_dir)

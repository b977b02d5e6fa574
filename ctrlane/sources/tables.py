"""Reading and writing tables.

All readers are lazy DataFrame scans, so Catalyst prunes columns and pushes
plain predicates into the Parquet reader.  Writers replace their target
atomically per Spark's ``overwrite`` mode and never merge with old output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PARQUET_SUFFIXES = (".parquet", ".pq")
CSV_SUFFIXES = (".csv", ".txt")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a Parquet file or a folder of parts, optionally a column subset.

    Only ``*.parquet`` parts are read, so marker files in the folder are ignored.
    """
    reader = spark.read
    if os.path.isdir(path):
        reader = reader.option("pathGlobFilter", "*.parquet")
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table as people hand it over: Parquet (.parquet, .pq) or comma-separated text with a header (.csv, .txt).

    Text is UTF-8, with or without a byte order mark. Values stay text; quoted ones may hold
    commas, line breaks and doubled quotes, and keep their spaces. An empty value is null. As
    values may span lines, a file is read by one task: hand over large tables in many files or
    as Parquet. Any other extension raises an error.
    """
    kind = path.lower().rstrip("/")
    if kind.endswith(PARQUET_SUFFIXES):
        return scan_parquet(spark, path)
    if not kind.endswith(CSV_SUFFIXES):
        raise ValueError(f"unsupported table format: {path}")
    rows = spark.read.options(header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8",
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return rows.toDF(*[c.removeprefix("\ufeff").strip('"') for c in rows.columns])


def describe_table(df: DataFrame) -> DataFrame:
    """One row per column in stored order: position, column, data_type, rows.

    The row count is a metadata-only count for Parquet scans.
    """
    spark = df.sparkSession
    rows = df.count()
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("rows", T.LongType(), False),
        ]
    )
    data = [
        (i + 1, f.name, f.dataType.simpleString().lower(), rows)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(data, schema)


def reshard(df: DataFrame, out_path: str, rows_per_file: int = 200_000,
            compression: str = "snappy") -> DataFrame:
    """Rewrite ``df`` as compressed Parquet parts of at most ``rows_per_file`` rows.

    The target folder is replaced, never appended to.  The written rows are
    counted back and the job fails if the count differs from the input.
    Returns the data set as read back.
    """
    spark = df.sparkSession
    expected = df.count()
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", compression)
        .parquet(out_path)
    )
    written = spark.read.parquet(out_path)
    got = written.count()
    if got != expected:
        raise RuntimeError(f"reshard wrote {got} rows, expected {expected}")
    return written


def write_table(df: DataFrame, path: str, compression: str = "zstd") -> None:
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder (one part per task), replacing old output."""
    df.write.mode("overwrite").option("header", True).csv(path)


def append_run_metrics(spark: SparkSession, metrics: DataFrame, path: str,
                       key: str = "run_id") -> DataFrame:
    """Add one row per run to the run table at ``path``, idempotent per ``key``.

    Each run has a partition of its own, and a write replaces only the partitions of its
    runs. A write that stops half-way therefore leaves all other runs as they were.
    Returns the table after the write.
    """
    (metrics.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))
    return spark.read.schema(metrics.schema).parquet(path).select(*metrics.columns)


def open_path(spark: SparkSession, path: str):
    """Hadoop's file system that holds ``path``, and the path as it names it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it lies."""
    files, found = open_path(spark, path)
    return files.getFileStatus(found).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that is either whole or absent. An existing file is an error."""
    files, draft = open_path(spark, f"{path}.{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(text.encode())
    out.close()
    if not files.rename(draft, open_path(spark, path)[1]):
        raise OSError(f"could not write {path}")

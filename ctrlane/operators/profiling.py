"""Per-column profiles of numeric columns, all columns in one pass.

Columns are unpivoted to a long ``(column, value)`` table so one aggregate
serves every column.  Exact percentiles and ranks come from value counts and
running totals (:mod:`ctrlane.operators.ordering`), order-dependent
diagnostics from range partitions; no column is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlane.functions.numeric import is_finite
from ctrlane.operators.ordering import adjacent_differences, exact_quantiles, running_totals


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                finite_only: bool = True) -> DataFrame:
    """``(keep..., column, value)`` as double; only finite values by default."""
    wide = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    long = wide.unpivot(list(keep), list(cols), "column", "value")
    return long.where(is_finite("value")) if finite_only else long


def column_domain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _order int")


def quantile_table(long: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles per column, one output column per name."""
    q = exact_quantiles(long, "column", "value", probs)
    return q.groupBy("column").agg(*[F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(n)
                                     for i, n in enumerate(names)])


def numeric_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """min, max, mean, median, p01, p95, p99 over finite values; null when none."""
    long = long_values(df, cols).cache()
    base = long.groupBy("column").agg(F.min("value").alias("min"), F.max("value").alias("max"),
                                      F.avg("value").alias("mean"))
    qs = quantile_table(long, [0.5, 0.01, 0.95, 0.99], ["median", "p01", "p95", "p99"])
    out = column_domain(df, cols).join(base, "column", "left").join(qs, "column", "left")
    return out.orderBy("_order").select("column", "min", "max", "mean", "median", "p01", "p95", "p99")


def approx_numeric_stats(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact min, max, mean; percentiles from ``percentile_approx`` (rank error ≤ n/accuracy)."""
    long = long_values(df, cols)
    pct = F.percentile_approx("value", [0.01, 0.5, 0.95, 0.99], accuracy)
    agg = long.groupBy("column").agg(F.min("value").alias("min"), F.max("value").alias("max"),
                                     F.avg("value").alias("mean"), pct.alias("_p"))
    out = column_domain(df, cols).join(agg, "column", "left").orderBy("_order")
    return out.select("column", "min", "max", "mean", F.col("_p")[1].alias("median"),
                      F.col("_p")[0].alias("p01"), F.col("_p")[2].alias("p95"), F.col("_p")[3].alias("p99"))


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows, nulls (NaN included), distinct finite values, moments and deciles."""
    rows = df.count()
    all_long = long_values(df, cols, finite_only=False)
    nulls = all_long.groupBy("column").agg(
        F.count(F.when(F.col("value").isNull() | F.isnan("value"), 1)).alias("nulls"))
    long = all_long.where(is_finite("value")).cache()
    base = long.groupBy("column").agg(
        F.count_distinct("value").alias("distinct"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = quantile_table(long, [0.1, 0.5, 0.9], ["p10", "p50", "p90"])
    out = (column_domain(df, cols).join(nulls, "column", "left").join(base, "column", "left")
           .join(qs, "column", "left").orderBy("_order"))
    return out.select(
        "column", F.lit(rows).cast("long").alias("rows"), F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        (F.coalesce("distinct", F.lit(0)) / F.lit(float(rows) if rows else None)).alias("distinct_ratio"),
        "mean", "std", "min", "p10", "p50", "p90", "max")


def last_digit_distribution(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of ``trunc(x) mod 10`` (floor modulo) per column, all ten digits."""
    spark = df.sparkSession
    long = long_values(df, cols)
    truncated = F.signum("value") * F.floor(F.abs("value"))
    digits = long.groupBy("column", F.pmod(truncated, F.lit(10.0)).cast("int").alias("last_digit")).agg(
        F.count(F.lit(1)).alias("count"))
    domain = column_domain(df, cols).crossJoin(
        spark.range(10).select(F.col("id").cast("int").alias("last_digit")))
    totals = digits.groupBy("column").agg(F.sum("count").alias("_n"))
    out = domain.join(digits, ["column", "last_digit"], "left").join(totals, "column", "left")
    share = F.when(F.col("_n") > 0, F.coalesce("count", F.lit(0)) / F.col("_n")).otherwise(F.lit(0.0))
    return out.orderBy("_order", "last_digit").select(
        "column", "last_digit", F.coalesce("count", F.lit(0)).cast("long").alias("count"), share.alias("share"))


def target_correlation(df: DataFrame, cols: Sequence[str], label: str = "clicked",
                       min_pairs: int = 100) -> DataFrame:
    """Pearson of value and label, and of the value's average rank and label.

    Average ranks come from per-value counts and running totals: a value's
    rank is the count of smaller values plus ``(ties + 1)/2``.
    """
    long = long_values(df, cols, keep=[label]).withColumn(label, F.col(label).cast("double")).cache()
    base = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("value", label).alias("_cov"),
        F.stddev_pop("value").alias("_sx"), F.stddev_pop(label).alias("_sy"))
    pearson = F.when((F.col("pairs") >= min_pairs) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                     F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("t"), F.sum(label).alias("ys"))
    cum = running_totals(per_value, ["column"], ["value"], ["t"])
    rank = F.col("cum_t") - F.col("t") + (F.col("t") + 1) / F.lit(2.0)
    sums = cum.groupBy("column").agg(
        F.sum(F.col("t")).alias("n"), F.sum(rank * F.col("t")).alias("sr"),
        F.sum(rank * rank * F.col("t")).alias("srr"), F.sum(rank * F.col("ys")).alias("sry"),
        F.sum("ys").alias("sy"))
    n, sr, srr, sry, sy = (F.col(c) for c in ["n", "sr", "srr", "sry", "sy"])
    var_r = n * srr - sr * sr
    var_y = n * sy - sy * sy
    rank_p = F.when((n >= min_pairs) & (var_r > 0) & (var_y > 0),
                    (n * sry - sr * sy) / F.sqrt(var_r * var_y))
    out = (column_domain(df, cols).join(base, "column", "left")
           .join(sums.select("column", rank_p.alias("rank_pearson")), "column", "left").orderBy("_order"))
    return out.select("column", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
                      pearson.alias("pearson"), "rank_pearson")


def monotonic_ratio(df: DataFrame, cols: Sequence[str], order: str = "ID") -> DataFrame:
    """Shares of neighbouring finite values (in ``order``) that rise or fall; 0 under 3 values."""
    long = long_values(df, cols, keep=[order])
    diffs = adjacent_differences(long, "column", [order], "value")
    out = column_domain(df, cols).join(diffs, "column", "left").orderBy("_order")
    enough = F.col("pairs") >= 2
    return out.select(
        "column",
        F.when(enough, F.col("non_decreasing") / F.col("pairs")).otherwise(F.lit(0.0)).alias("inc_ratio"),
        F.when(enough, F.col("non_increasing") / F.col("pairs")).otherwise(F.lit(0.0)).alias("dec_ratio"))


def chunk_mean_spread(df: DataFrame, cols: Sequence[str], k: int = 20, order: str = "ID") -> DataFrame:
    """Population std of the means of k consecutive equal chunks of finite values in ``order``."""
    long = long_values(df, cols, keep=[order]).withColumn("_one", F.lit(1))
    ranked = running_totals(long, ["column"], [order], ["_one"])
    sizes = long.groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    with_c = ranked.join(F.broadcast(sizes), "column").withColumn("c", F.floor(F.col("n") / F.lit(k)))
    r = F.col("cum__one") - 1
    chunks = (with_c.where((F.col("n") >= k) & (r < F.col("c") * k))
              .groupBy("column", (r / F.col("c")).cast("long").alias("chunk"))
              .agg(F.avg("value").alias("m")))
    spread = chunks.groupBy("column").agg(F.stddev_pop("m").alias("std_of_means"))
    out = column_domain(df, cols).join(sizes, "column", "left").join(spread, "column", "left").orderBy("_order")
    return out.select("column", F.floor(F.coalesce("n", F.lit(0)) / F.lit(k)).cast("long").alias("chunk_size"),
                      "std_of_means")


def column_hints(summary: DataFrame, digits: DataFrame, mono: DataFrame, corr: DataFrame) -> DataFrame:
    """Flags from the diagnostics: id-like, monotonic, hash-like, label-related, none."""
    digit_dev = digits.groupBy("column").agg(F.avg(F.abs(F.col("share") - F.lit(0.1))).alias("_dev"))
    j = (summary.select("column", "distinct_ratio").join(digit_dev, "column")
         .join(mono, "column").join(corr, "column"))
    id_like = F.coalesce(F.col("distinct_ratio") > 0.95, F.lit(False))
    monotonic = (F.col("inc_ratio") > 0.98) | (F.col("dec_ratio") > 0.98)
    hash_like = (F.col("_dev") < 0.02) & F.coalesce(F.col("distinct_ratio") > 0.5, F.lit(False))
    related = ((F.abs(F.coalesce("pearson", F.lit(0.0))) > 0.05)
               | (F.abs(F.coalesce("rank_pearson", F.lit(0.0))) > 0.05))
    out = j.select("column", id_like.alias("id_like"), monotonic.alias("monotonic"),
                   hash_like.alias("hash_like"), related.alias("related"))
    return out.withColumn("no_structure", ~(F.col("id_like") | F.col("monotonic") | F.col("hash_like")
                                             | F.col("related")))


def detect_categoricals(df: DataFrame, cols: Sequence[str], max_card: int = 5000,
                        min_integer_share: float = 0.999) -> DataFrame:
    """Float columns with few distinct values that are (nearly) whole numbers."""
    long = long_values(df, cols, finite_only=False).where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    whole = is_finite("value") & (F.abs(F.col("value") - F.bround("value")) <= F.lit(1e-6))
    agg = long.groupBy("column").agg(F.count_distinct("value").alias("distinct_count"),
                                     F.avg(F.when(whole, 1.0).otherwise(0.0)).alias("integer_share"))
    out = column_domain(df, cols).join(agg, "column", "left").orderBy("_order")
    dc = F.coalesce("distinct_count", F.lit(0)).cast("long")
    return out.select("column", dc.alias("distinct_count"), "integer_share",
                      F.coalesce((dc <= max_card) & (F.col("integer_share") >= min_integer_share),
                                 F.lit(False)).alias("is_categorical"))


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of many columns in one pass (nulls not counted)."""
    spark = df.sparkSession
    row = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    return spark.createDataFrame([(c, int(row[f"_{i}"])) for i, c in enumerate(cols)],
                                 "column string, approx_distinct bigint")


def frequent_values(df: DataFrame, cols: Sequence[str], k: int, tracked: int = 10_000) -> DataFrame:
    """``(column, value, count)``: exact counts that include each column's ``k`` most frequent values.

    Columns must be of one type; null is a value. One pass keeps a sketch of at most ``tracked``
    values per column in each task. It is exact if a column has no more values. Otherwise it
    bounds the counts, and only values that can still be among the first ``k`` are counted in a
    second pass, so rare values are never shuffled. Columns without such a gap, like nearly
    unique numbers, are counted in full.
    """
    spark, names = df.sparkSession, {f"_{i}": c for i, c in enumerate(cols)}
    wide = df.select(*[F.col(f"`{c}`").alias(n) for n, c in names.items()])
    found = wide.agg(F.count("*").alias("rows"), *[F.expr(f"approx_top_k({n}, {tracked}, {tracked})").alias(n) for n in names]).first()
    # No count is too low, and none is too high by more than this (the sketch's guarantee).
    error = 3.5 * found["rows"] / tracked
    sure, candidates, full = [], [], []
    for n in names:
        items = sorted(((r["count"], r["item"]) for r in found[n] or ()), key=lambda i: -i[0])
        least = items[k - 1][0] - error if len(items) >= k else 0
        if sum(count for count, _ in items) == found["rows"]:
            sure += [(n, value, count) for count, value in items]
        elif least > 2 * error and (len(items) < tracked or least > items[-1][0]):
            candidates += [(n, value) for count, value in items if count >= least]
        else:
            full.append(n)
    kind = wide.dtypes[0][1]
    counts = spark.createDataFrame(sure, f"column string, value {kind}, count bigint")
    if candidates:
        few = spark.createDataFrame(candidates, f"of string, item {kind}")
        long = wide.unpivot([], sorted({n for n, _ in candidates}), "column", "value")
        kept = long.join(F.broadcast(few), (F.col("column") == F.col("of")) & F.col("value").eqNullSafe(F.col("item")))
        counts = counts.unionByName(kept.groupBy("column", "value").count())
    if full:
        counts = counts.unionByName(wide.unpivot([], full, "column", "value").groupBy("column", "value").count())
    table = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return counts.select(table[F.col("column")].alias("column"), "value", "count")


def top_values(df: DataFrame, cols: Sequence[str], k: int = 20) -> DataFrame:
    """The k most frequent values of each column as text, nulls included; -0.0 counts as 0.0.

    Ties go to the smaller text, null last.
    """
    numbers = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    wide = df.select(*[(F.col(c) + F.lit(0.0).cast(df.schema[c].dataType) if c in numbers else F.col(c)).cast("string").alias(c) for c in cols])
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.col("value").cast("binary").asc_nulls_last())
    ranked = frequent_values(wide, cols, k).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column", F.col("rank").cast("int"), "value", F.col("count").cast("long"))

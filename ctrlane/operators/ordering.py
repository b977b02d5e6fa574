"""Global order without a single-task window.

A window with no ``partitionBy`` sorts the whole table in one task.  These
helpers instead range-partition on the ordering keys, sort inside each
partition, and pin that layout with a reliable checkpoint so partition ids
and positions stay fixed if tasks are re-run.  Per-partition totals (one row
per partition and group, a table bounded by the partition count plus the
number of groups) give each partition its offset; offsets are joined back.

* :func:`global_index` numbers rows 0, 1, 2, ... in a total order.
* :func:`running_totals` adds inclusive running sums per group.
* :func:`exact_quantiles` finds interpolated percentiles from value counts
  and running totals, never holding a whole column in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrlane.session import pin, shuffle_partitions

PID = "_pid"
POS = "_pos"


def _sort_keys(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def ordered_partitions(df: DataFrame, order: Sequence[Column | str],
                       num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``order``; add partition id and position, then pin."""
    n = num_partitions or shuffle_partitions(df.sparkSession)
    keys = _sort_keys(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    staged = ranged.select(
        "*",
        pid.alias(PID),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)).alias(POS),
    )
    return pin(staged)


def _offsets(totals: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Exclusive prefix sums of per-partition totals, per group, in partition order."""
    w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0)))
    w = w.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        PID, *group_cols,
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_off_{c}") for c in value_cols],
    )


def global_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_index",
                 num_partitions: int | None = None) -> DataFrame:
    """Add a gap-free 0-based row number in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be independent of the input's partitioning.
    """
    staged = ordered_partitions(df, order, num_partitions)
    counts = staged.groupBy(PID).agg(F.count(F.lit(1)).alias("n"))
    offsets = _offsets(counts, [], ["n"])
    out = staged.join(F.broadcast(offsets), on=PID, how="left")
    return out.select(
        *[c for c in df.columns],
        (F.col("_off_n") + F.col(POS)).cast("bigint").alias(name),
    )


def running_totals(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str],
                   value_cols: Sequence[str], prefix: str = "cum_",
                   num_partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``value_cols`` within each group, in ``order``.

    Meant for few, large groups (columns of a table, models, grid points):
    one group may span many partitions.  Rows that tie on ``order`` must be
    pre-aggregated by the caller so the sums are well defined.
    """
    order_keys = [F.col(c).asc() for c in group_cols] + _sort_keys(order)
    staged = ordered_partitions(df, order_keys, num_partitions)
    totals = staged.groupBy(PID, *group_cols).agg(*[F.sum(c).alias(c) for c in value_cols])
    offsets = _offsets(totals, group_cols, value_cols)
    s, o = staged.alias("s"), F.broadcast(offsets).alias("o")
    cond = [F.col(f"s.{PID}") == F.col(f"o.{PID}")] + [
        F.col(f"s.{g}").eqNullSafe(F.col(f"o.{g}")) for g in group_cols]
    joined = s.join(o, cond, "left").select(
        "s.*", *[F.col(f"o._off_{c}").alias(f"_off_{c}") for c in value_cols])
    w = (Window.partitionBy(PID, *group_cols).orderBy(POS)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(w) + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in value_cols],
    )


def exact_quantiles(long_df: DataFrame, key_col: str, value_col: str,
                    probs: Sequence[float] | dict, buckets_per_key: int = 1024) -> DataFrame:
    """Linearly interpolated quantiles at position ``q·(n-1)`` per key.

    ``long_df`` holds one row per observation: ``(key, value)`` with non-null
    values.  ``probs`` is one list for every key or a dict of lists per key.
    Returns ``(key, n, q_index, q, value)``, ``q_index`` being the position of
    ``q`` in its list.

    Values are counted and given rank intervals ``[start, cum)`` by running
    totals.  The ranks each quantile needs (floor and ceil of ``q·(n-1)``)
    form a small table, bucketed by ``rank // B`` with about
    ``buckets_per_key`` buckets per key; each value interval joins the
    buckets it spans.  The work is linear in the distinct values plus the
    needed ranks, and no key's values are gathered into one task.
    """
    spark = long_df.sparkSession
    counts = long_df.groupBy(key_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_totals(counts, [key_col], [value_col], ["cnt"])
    sizes = {r[key_col]: int(r["n"]) for r in counts.groupBy(key_col).agg(F.sum("cnt").alias("n")).collect()}
    per_key = probs if isinstance(probs, dict) else {k: probs for k in sizes}
    key_type = dict(long_df.dtypes)[key_col]
    widths = spark.createDataFrame(
        [(k, max(1, -(-n // buckets_per_key)), n, [float(q) for q in per_key.get(k, ())]) for k, n in sizes.items()],
        f"{key_col} {key_type}, _w bigint, n bigint, _qs array<double>")
    pos = F.col("q") * (F.col("n") - 1)
    ranks = F.array(F.struct(F.lit("lo").alias("kind"), F.floor(pos).alias("r")), F.struct(F.lit("hi").alias("kind"), F.ceil(pos).alias("r")))
    targets = widths.select(key_col, "_w", "n", F.posexplode("_qs").alias("q_index", "q")).select(
        key_col, "q_index", "q", "_w", F.explode(ranks).alias("at")).select(
        key_col, "q_index", "q", "at.*", F.floor(F.col("at.r") / F.col("_w")).alias("bucket"))
    spans = cum.join(F.broadcast(widths.drop("_qs")), key_col).select(
        key_col, value_col, "n", (F.col("cum_cnt") - F.col("cnt")).alias("start"), "cum_cnt",
        F.explode(F.sequence(F.floor((F.col("cum_cnt") - F.col("cnt")) / F.col("_w")).cast("bigint"),
                             F.floor((F.col("cum_cnt") - 1) / F.col("_w")).cast("bigint"))).alias("bucket"))
    hits = spans.join(F.broadcast(targets), [key_col, "bucket"]).where(
        (F.col("r") >= F.col("start")) & (F.col("r") < F.col("cum_cnt")))
    per_q = hits.groupBy(key_col, "n", "q_index", "q").agg(
        F.max(F.when(F.col("kind") == "lo", F.col(value_col))).alias("v_lo"),
        F.max(F.when(F.col("kind") == "hi", F.col(value_col))).alias("v_hi"))
    pos = F.col("q") * (F.col("n") - 1)
    frac = pos - F.floor(pos)
    value = F.when((frac == 0) | (F.col("v_lo") == F.col("v_hi")), F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    return per_q.select(key_col, "n", "q_index", "q", value.alias(value_col))


def adjacent_differences(long_df: DataFrame, key_col: str, order: Sequence[str],
                         value_col: str) -> DataFrame:
    """Per key, count neighbour differences in ``order``: all, ``>= 0`` and ``<= 0``.

    Differences inside a range partition come from ``lag``; the pair that
    straddles two partitions is formed from each segment's first value and
    the previous segment's last value (a table of one row per segment).
    """
    staged = ordered_partitions(long_df.select(key_col, *order, value_col),
                                [F.col(key_col).asc()] + _sort_keys(order))
    w = Window.partitionBy(PID, key_col).orderBy(POS)
    d_inner = staged.select(key_col, (F.col(value_col) - F.lag(value_col).over(w)).alias("d"))
    segs = staged.groupBy(PID, key_col).agg(F.min_by(value_col, POS).alias("first"),
                                            F.max_by(value_col, POS).alias("last"))
    wb = Window.partitionBy(key_col).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    d_edge = segs.select(key_col, (F.col("first") - F.last("last", ignorenulls=True).over(wb)).alias("d"))
    d = d_inner.unionByName(d_edge)
    return d.groupBy(key_col).agg(F.count("d").alias("pairs"),
                                  F.count(F.when(F.col("d") >= 0, 1)).alias("non_decreasing"),
                                  F.count(F.when(F.col("d") <= 0, 1)).alias("non_increasing"))
